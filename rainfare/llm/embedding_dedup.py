"""Link near-duplicate embeddings using an inverted file index with product quantisation (IVF-PQ).

Each distinct vector is indexed as a residual code in the inverted list of its nearest coarse centroid, and probes its
nearest lists. Within a list, lookup tables give the distance from a query to each code. A pair is verified with exact
cosine similarity unless that distance rules it out even after allowing for the quantisation error. Quantisation
therefore costs no recall; only unprobed lists can cause missed pairs. Lists are compared with their queries in tiles
of bounded size, and each tile returns one row per linked vector rather than one per pair.

A dense cluster of near-duplicates (the ``crowd`` column) would still need a quadratic number of comparisons, so the
sample is also used to find the centres of such clusters. All vectors within half the threshold angle of the same
centre are guaranteed to link, and are counted without pairwise comparison.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from rainfare.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    map_batches,
    map_groups,
)
from rainfare.llm.quantizer import SUBSPACE_WIDTH, Quantizer
from rainfare.llm.tables import (
    stratified_sample,
    left_tiles,
    right_tiles,
    store,
    with_component_leaders,
)
from rainfare.operators.graphs import local_connected_components
from rainfare.operators.keyed import join_skewed
from rainfare.sinks.workspace import drop_materialized

_CELL_KEYS = ["scope", "list", "crowd"]
_LINKS_SCHEMA = "node long, root long, links long"
_PROBES_PER_TURN, _MAX_TURNS = 4, 16
_SAMPLE_PER_LIST = 8
_VECTOR_BATCH_SIZE = 1024

# Allows for single-precision rounding error in distances and cosine similarities.
_ROUNDING_TOLERANCE = 2e-3

# A dense cluster centre needs at least _CROWD close neighbours among the first _CROWD_SAMPLE sampled vectors.
_CROWD, _CROWD_SAMPLE = 8, 2048

_VALID_EMBEDDING_FILTER = "label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"


def link_near_duplicates(
    vectors: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.99,
    sample_size: int = 16_384,
    tile_size: int = 1024,
) -> DataFrame:
    """Return each row's ``vec_id``, near-duplicate count (``n_links``) and ``component_id``.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity of their
    ``embedding`` values is at least ``cosine``. ``component_id`` is the smallest id in the row's connected component.

    The quantiser is fitted on at most ``sample_size`` vectors, but all vectors are indexed. ``recall`` is the target
    recall for pairs exactly at the threshold; closer pairs have higher recall, and 1 probes every list.
    ``tile_size`` limits the number of vectors on each side of a tile and does not affect the result.

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null or non-finite
    element. Vectors of different dimensions are never linked. Identical vectors (identified by a 64-bit hash) and
    duplicate rows always are. ``component_id`` is null only if the component has no non-null id. Empty input gives
    empty output, and other columns are ignored.
    """
    if not 0 < cosine <= 1 or not 0 < recall <= 1:
        raise ValueError("cosine and recall must lie above 0 and not above 1")
    node_id = F.when(
        F.expr(_VALID_EMBEDDING_FILTER), F.xxhash64("label", "embedding")
    ).alias("node")
    keyed_vectors = vectors.select(
        F.col("vec_id").cast("long"), node_id, "label", "embedding"
    )
    distinct_vectors = (
        keyed_vectors.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.first(F.xxhash64("label", F.size("embedding"))).alias("scope"),
            F.first("embedding").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        )
    )
    nodes = store(distinct_vectors)

    links = _search_neighbours(nodes, cosine, recall, sample_size, tile_size)
    components = with_component_leaders(
        nodes.drop("scope", "vector"),
        links.selectExpr("node AS source", "root AS target"),
    )
    node_stats = components.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    return join_skewed(
        keyed_vectors.select("vec_id", "node"), node_stats, ["node"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
    )


def _search_neighbours(
    nodes: DataFrame, cosine: float, recall: float, sample_size: int, tile_size: int
) -> DataFrame:
    """Return rows with a ``node``, a ``root`` that it is connected to, and a partial link count (``links``)."""
    num_nodes, max_scope_size = (
        nodes.groupBy("scope").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not num_nodes:
        return nodes.selectExpr("node", "node AS root", "copies AS links")
    sample = stratified_sample(
        nodes.selectExpr("node AS draw", "vector"),
        F.lit(0),
        {0: num_nodes},
        sample_size,
    )
    sample = sample.toArrow()["vector"] or nodes.limit(1).toArrow()["vector"]
    index_dim = (
        math.ceil(np.median(np.diff(flatten_lists(sample)[1])) / SUBSPACE_WIDTH)
        * SUBSPACE_WIDTH
    )
    num_lists = max(
        min(math.isqrt(max_scope_size) // 2, len(sample) // _SAMPLE_PER_LIST), 1
    )
    quantizer = Quantizer.fit(
        _project_to_index_space(sample, index_dim), num_lists, cosine, recall
    )

    vectors = nodes.drop("first")
    closeness = math.sqrt((1 + cosine) / 2) + _ROUNDING_TOLERANCE
    centres = _find_dense_cluster_centres(
        _project_to_index_space(sample[:_CROWD_SAMPLE], index_dim), closeness
    )
    schema = f"{vectors.schema.toDDL()}, lists array<long>, codes binary, error float, crowd long"
    encoded = store(
        map_batches(
            vectors,
            _encode,
            schema,
            quantizer=quantizer,
            centres=centres,
            closeness=closeness,
        )
    )

    probes = encoded.select("*", F.explode("lists").alias("list")).withColumn(
        "at_home", F.expr("list = lists[0]")
    )
    grids = store(_build_grids(probes, tile_size))
    links = store(_link_dense_clusters(encoded))
    # Vectors are shuffled to every list they probe, so process the lists in passes and free the shuffle data after each.
    pass_expr = F.col("list") % min(
        math.ceil(quantizer.probes / _PROBES_PER_TURN), _MAX_TURNS
    )
    for (pass_id,) in grids.select(pass_expr).distinct().collect():
        tiles = _assign_tiles(probes.filter(pass_expr == pass_id), grids)
        tile_links = map_groups(
            tiles,
            [*_CELL_KEYS, "tile"],
            _search_tile,
            _LINKS_SCHEMA,
            quantizer=quantizer,
            cosine=cosine,
        )
        links = links.union(store(tile_links))
    drop_materialized(encoded, grids)
    return links


def _link_dense_clusters(encoded: DataFrame) -> DataFrame:
    members = encoded.filter("crowd > 0")
    clusters = members.groupBy("scope", "crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    return join_skewed(members, clusters, ["scope", "crowd"]).selectExpr(
        "node", "root", "size - copies AS links"
    )


def _build_grids(probes: DataFrame, tile_size: int) -> DataFrame:
    """Compute the tile grid dimensions for each cell of each inverted list.

    A list has one cell per dense cluster, plus cell 0 for unclustered vectors. A query searches every cell except that
    of its own dense cluster.
    """
    cell_counts = probes.groupBy(_CELL_KEYS).agg(
        F.count("*").alias("probing"), F.count_if("at_home").alias("stored")
    )
    num_queries = F.sum("probing").over(Window.partitionBy("scope", "list")) - F.expr(
        "IF(crowd > 0, probing, 0)"
    )
    block_counts = {
        "left_blocks": F.ceil(num_queries / tile_size),
        "right_blocks": F.ceil(F.col("stored") / tile_size),
    }
    return (
        cell_counts.withColumns(block_counts)
        .filter("left_blocks > 0 AND right_blocks > 0")
        .select(*_CELL_KEYS, *block_counts)
    )


def _assign_tiles(probes: DataFrame, grids: DataFrame) -> DataFrame:
    columns = [*_CELL_KEYS, "node", "copies", "vector", "codes", "error", "at_home"]
    cell_probes = join_skewed(
        probes.withColumnRenamed("crowd", "own_crowd"), grids, ["scope", "list"]
    )
    queries = cell_probes.filter("crowd = 0 OR crowd != own_crowd").select(
        *columns, left_tiles("node")
    )
    indexed = join_skewed(probes.filter("at_home"), grids, _CELL_KEYS).select(
        *columns, right_tiles("node")
    )
    return queries.withColumn("is_query", F.lit(True)).union(
        indexed.withColumn("is_query", F.lit(False))
    )


def _find_dense_cluster_centres(
    unit_vectors: np.ndarray, closeness: float
) -> np.ndarray:
    adjacency = unit_vectors @ unit_vectors.T >= closeness
    centre_indices = []
    while (neighbour_counts := adjacency.sum(axis=1)).max() >= _CROWD:
        centre_indices.append(neighbour_counts.argmax())
        adjacency = adjacency[:, ~adjacency[centre_indices[-1]]]
    return unit_vectors[centre_indices]


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened float64 values and offsets, scaling each vector by a power of two so squaring cannot overflow."""
    values, offsets = flatten_lists(vectors)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return (
        np.ldexp(
            values.astype(np.float64), -exponents[offsets_to_parent_indices(offsets)]
        ),
        offsets,
    )


def _project_to_index_space(
    vectors: pa.Array | pa.ChunkedArray, index_dim: int
) -> np.ndarray:
    """L2-normalise vectors, then zero-pad or truncate them to ``index_dim``. Padding and truncation never increase distances."""
    values, offsets = _scale_vectors(vectors)
    rows = offsets_to_parent_indices(offsets)
    columns = concat_ranges(0, np.diff(offsets))
    values = values / np.sqrt(np.bincount(rows, values**2))[rows]
    in_bounds = columns < index_dim
    projected = np.zeros((len(vectors), index_dim), np.float32)
    projected[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return projected


def _encode(
    batches: Batches, quantizer: Quantizer, centres: np.ndarray, closeness: float
) -> Batches:
    """Append each vector's probed lists, PQ codes, quantisation error and dense cluster id.

    A pair that spans two lists is searched only from the lower-numbered list, so it is counted once.
    """
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
            unit_vectors = _project_to_index_space(
                chunk["vector"], quantizer.centroids.shape[1]
            )
            list_ids = quantizer.nearest_lists(unit_vectors)
            codes, errors = quantizer.encode(unit_vectors, list_ids[:, 0])
            probe_mask = list_ids >= list_ids[:, :1]
            chunk = chunk.append_column(
                "lists",
                to_list_array(
                    list_ids[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
                ),
            )
            chunk = chunk.append_column(
                "codes",
                to_binary_array(
                    codes.ravel(), np.arange(len(chunk) + 1) * codes.shape[1]
                ),
            )
            cluster_ids = np.column_stack(
                [np.full(len(chunk), closeness), unit_vectors @ centres.T]
            ).argmax(axis=1)
            yield chunk.append_column("error", errors).append_column(
                "crowd", cluster_ids
            )


def _search_tile(tile: pa.Table, quantizer: Quantizer, cosine: float) -> pa.Table:
    nodes, copy_counts, errors, is_primary_list = (
        tile[name].to_numpy() for name in ("node", "copies", "error", "at_home")
    )
    indexed, queries = (
        np.flatnonzero(tile["is_query"].to_numpy() == flag) for flag in (False, True)
    )
    codes = flatten_bytes(tile["codes"])[0].reshape(len(tile), -1)
    unit_vectors = _project_to_index_space(tile["vector"], quantizer.centroids.shape[1])

    distances = quantizer.distances(
        codes[indexed], tile["list"][0].as_py(), unit_vectors[queries]
    )
    candidate_mask = (
        distances
        <= math.sqrt(2 - 2 * cosine) + errors[indexed, None] + _ROUNDING_TOLERANCE
    )
    candidate_mask &= ~is_primary_list[queries] | (
        nodes[queries] < nodes[indexed, None]
    )
    rows = candidate_mask.any(axis=1)
    columns = candidate_mask.any(axis=0)
    indexed = indexed[rows]
    queries = queries[columns]
    candidate_mask = candidate_mask[rows][:, columns]

    exact_vectors = _scale_vectors(tile["vector"])[0].reshape(len(tile), -1)
    squared_norms = (exact_vectors**2).sum(axis=1)
    similarities = (
        exact_vectors[indexed]
        @ exact_vectors[queries].T
        / np.sqrt(squared_norms[indexed, None] * squared_norms[queries])
    )
    rows, columns = np.nonzero(candidate_mask & (similarities >= cosine))
    sources, targets = indexed[rows], queries[columns]
    link_counts = np.bincount(sources, copy_counts[targets], len(tile)) + np.bincount(
        targets, copy_counts[sources], len(tile)
    )
    linked_rows, roots = local_connected_components(sources, targets)
    return pa.table(
        {
            "node": nodes[linked_rows],
            "root": nodes[roots],
            "links": link_counts[linked_rows].astype(np.int64),
        }
    )
