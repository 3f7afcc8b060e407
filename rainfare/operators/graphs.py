"""Graph algorithms over an edge DataFrame with ``source`` and ``target`` columns.

Each pass is materialized in the shared working directory. This truncates the lineage, so a lost executor costs at most
one pass, and gives the next pass accurate size statistics for join planning. Every loop runs to convergence.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.session import add_package_to_worker_path
from rainfare.sinks.workspace import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

_STEPS_PER_PASS = 12

# A task needs about 100 MB of memory for this many edges.
_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` (the component's minimum node ID) for every node linked to another.

    Edges are undirected and node IDs are 64-bit integers. Tasks run union-find on bounded chunks of edges. If a node
    has different roots in different chunks, those roots are linked and the contracted graph is solved recursively.
    Chunks are range-partitioned by node, so long chains shrink quickly and a high-degree node spans many chunks.
    """
    ordered = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS a", "least(source, target) AS b"
    )
    canonical_edges = materialize(ordered)
    if canonical_edges.count() <= edges_per_chunk:
        return _find_roots_per_chunk(canonical_edges.coalesce(1), edges_per_chunk).toDF(
            "node", "component"
        )
    roots = materialize(
        _find_roots_per_chunk(
            canonical_edges.distinct().sort("a", "b"), edges_per_chunk
        )
    )
    drop_materialized(canonical_edges)
    min_roots = roots.groupBy("node").agg(F.min("root").alias("smallest"))
    cross_chunk_edges = (
        roots.join(min_roots, "node")
        .selectExpr("root AS source", "smallest AS target")
        .distinct()
    )
    merged = connected_components(cross_chunk_edges, edges_per_chunk).toDF(
        "smallest", "merged"
    )
    return min_roots.join(merged, "smallest", "left").selectExpr(
        "node", "coalesce(merged, smallest) AS component"
    )


def local_connected_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory graph and the minimum node ID in each node's component."""
    nodes, endpoints = np.unique([sources, targets], return_inverse=True)
    parent = np.arange(len(nodes))
    left, right = endpoints.reshape(2, -1)
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]


def _find_roots_per_chunk(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Return each chunk's nodes with their ``root``, the minimum node ID reachable within that chunk."""

    def process_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, roots = local_connected_components(
            *(column.to_numpy() for column in pa.Table.from_batches(chunk))
        )
        return pa.record_batch({"node": nodes, "root": roots})

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield process_chunk(chunk)
                chunk = []
        if chunk:
            yield process_chunk(chunk)

    add_package_to_worker_path(edges.sparkSession)
    return edges.mapInArrow(find_roots, "node bigint, root bigint")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths: the minimum total ``cost`` from each node to every other reachable node.

    ``edges`` has one row per directed edge, with a positive integer ``cost``. Each pass extends only the paths
    improved in the previous pass, joining them to the best known paths so the hop count covered doubles each time.
    """
    paths = materialize(
        edges.filter("source != target").selectExpr(
            "source", "target", "cost", "true AS improved"
        )
    )
    while True:
        suffixes = paths.selectExpr(
            "source AS target", "target AS destination", "cost AS onward_cost"
        )
        candidates = (
            paths.filter("improved")
            .repartition(edges.sparkSession.sparkContext.defaultParallelism, "source")
            .join(suffixes, "target")
            .filter("source != destination")
            .selectExpr(
                "source",
                "destination AS target",
                "cost + onward_cost AS cost",
                "NULL AS known_cost",
            )
        )
        relaxed = (
            paths.selectExpr("source", "target", "cost", "cost AS known_cost")
            .unionByName(candidates)
            .groupBy("source", "target")
            .agg(
                F.min("cost").alias("cost"),
                (~F.min("cost").eqNullSafe(F.min("known_cost"))).alias("improved"),
            )
        )
        previous_paths = paths
        paths, metrics = materialize_with_metrics(
            relaxed, improved=F.bool_or("improved")
        )
        drop_materialized(previous_paths)
        if not metrics.improved:
            return paths.drop("improved")


def stationary_distribution(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each ``node``'s PageRank ``share`` by power iteration over edges with a positive ``weight``.

    With probability ``damping`` the random walk follows an edge, in proportion to its weight. Otherwise, and always
    at a dangling node, it teleports to a random node. The L1 error of the result is less than ``tolerance``.
    ``edges`` is read more than once.
    """
    if not 0 < damping < 1 or not tolerance >= 1e-13:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be at least 1e-13"
        )
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, weight * 0) AS (source, weight)"
    )
    nodes = endpoints.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = edges.join(nodes, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("chance"),
        F.lit(None).alias("jump"),
    )
    # Zero-probability self-loops keep every node in each iteration and store its teleport probability.
    self_loops = nodes.select(
        "source",
        "source",
        F.lit(0.0),
        F.when(F.col("outgoing") > 0, 1 - damping).otherwise(1.0),
    )
    transitions, graph_stats = materialize_with_metrics(
        edge_transitions.union(self_loops),
        moves=F.count("*"),
        nodes=F.count("jump"),
        jumping=F.sum("jump"),
    )
    # There are many cheap iterations, so scale the partition count to the graph. Small graphs then need no shuffles.
    transitions = transitions.coalesce(
        math.ceil((graph_stats.moves + 1) / _EDGES_PER_TASK)
    )

    step_aggregates = [
        F.expr("1 + sum(score * chance) AS score"),
        F.expr("max(score) FILTER (WHERE jump IS NOT NULL) AS before"),
        F.expr("max(jump) AS own_jump"),
    ]
    scores = transitions.filter("jump IS NOT NULL").select(
        "source", F.lit(1.0).alias("score")
    )
    teleport_mass = graph_stats.jumping
    total = graph_stats.nodes
    while graph_stats.nodes:
        previous_scores = scores
        # Rescale scores so that teleportation contributes exactly 1 to each node.
        scores = scores.withColumn(
            "score", F.col("score") * (graph_stats.nodes / teleport_mass)
        )
        for _ in range(_STEPS_PER_PASS):
            scores = (
                scores.join(transitions, "source")
                .groupBy(F.col("target").alias("source"))
                .agg(*step_aggregates)
            )
        scores, (teleport_mass, total, delta) = materialize_with_metrics(
            scores,
            jumping=F.sum(F.col("score") * F.col("own_jump")),
            total=F.sum("score"),
            change=F.sum(F.abs(F.col("score") - F.col("before"))),
        )
        drop_materialized(previous_scores)
        # Each iteration shrinks the error by at least the damping factor, and normalising at most doubles it.
        if 2 * delta * damping / (1 - damping) < tolerance * total:
            break
    return scores.select(
        F.col("source").alias("node"),
        F.try_divide("score", F.lit(total)).alias("share"),
    )
