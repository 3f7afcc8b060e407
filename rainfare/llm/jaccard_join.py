"""Cluster documents by the Jaccard similarity of their word shingles, using an exact join on parity sketches.

A parity sketch is an array of cells, with each shingle XOR-ed into the cell selected by its hash. Shingles shared by
two sets cancel out, so the Hamming distance between their sketches is at most the size of their symmetric difference.

*Pigeonhole join.* Sets are bucketed into bands by size. If two similar sets in a band differ in at most d shingles,
the band's sketch has more than d 64-bit cells. Any d + 1 cells of a set therefore include at least one match with each
similar set. Each set emits its d + 1 rarest cells as join keys and omits the remaining ``spare`` cells, which keeps
boilerplate out of the join. A set with d + 1 unique cells cannot match any other.

*Verification.* Sets that share a join key are verified against one of them, the pivot. Those that match the pivot are
already connected, so a cluster of near-duplicates takes linear work. Those that do not (``loose``) are compared with
the other sets, unless they have too many unique shingles. Comparisons run in tiles of bounded size, where a sketch
with one bit per shingle prunes most pairs and the rest are verified by exact intersection.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from rainfare.llm.batches import (
    Batches,
    iter_chunks,
    flatten_lists,
    to_list_array,
    map_batches,
    map_groups,
)
from rainfare.llm.shingles import (
    Similarity,
    build_parity_sketches,
    hash_shingle_sets,
    build_shingle_sets,
)
from rainfare.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    join_on_document_key,
    document_key,
    left_tiles,
    right_tiles,
    add_salt,
    store,
    text_or_empty,
    with_component_leaders,
    filter_duplicate_keys,
)
from rainfare.operators.columns import with_columns_evaluated_once
from rainfare.operators.keyed import join_skewed
from rainfare.sinks.workspace import drop_materialized

# Maximum set size in each band.
_BAND_UPPER_BOUNDS = np.array([math.ceil(8 * 1.5**band) for band in range(50)])

# Sketch cells per allowed difference, plus a few extra so that each set can select its rarest cells.
_CELLS_PER_DIFFERENCE, _EXTRA_CELLS = 1.25, 4

# Sketch bits per allowed difference, chosen so that differences rarely cancel out through hash collisions.
_BITS_PER_DIFFERENCE = 16

# Fixed overhead per set, measured in shingles. Limits the number of small sets in a tile.
_SET_LOAD = 512

# Splitting a dense cluster across more tasks is not worthwhile below this many sets per tile side.
_SMALL_BLOCK = 64


def find_similar_components(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_load: int = 2**19
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    No similar pair is missed, and texts are never truncated. Shingles and sets are identified by 64-bit hashes.
    ``tile_load`` limits the number of shingles on each side of a tile and does not affect the result.

    The similarity threshold is inclusive. A null, empty or blank text has no shingles and forms its own component.
    Null ids sort last, so ``component_id`` is null only if the component has no non-null id. Duplicate rows are
    preserved, empty input gives empty output, and other columns are ignored.
    """
    components = _with_representatives(docs, similarity, tile_load)
    return components.select(
        "itself.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_load: int = 2**19
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of ``find_similar_components``."""
    components = _with_representatives(docs, similarity, tile_load)
    representatives = components.filter("itself = leader").select(
        "itself.id", "itself.variant"
    )
    return (
        join_on_document_key(docs, representatives, "semi")
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .select("doc.*")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_load: int = 2**19
) -> DataFrame:
    """Return the edges underlying ``find_similar_components`` as ``doc_id``, ``earlier_id`` and ``jaccard``.

    Each shingle set is represented by its first document. Exact duplicates are paired only with that representative,
    and distinct sets are paired once, through their representatives. The number of pairs is quadratic in the size of
    a near-duplicate cluster, a cost that ``find_similar_components`` avoids.
    """
    profiles, nodes = _build_profiles(docs, similarity)
    members = _build_pivot_members(docs, nodes, similarity)
    links = _find_links_in_tiles(
        members.withColumn("loose", F.lit(True)), similarity, tile_load, spanning=False
    ).distinct()
    drop_materialized(members)
    for end in ("source", "target"):
        links = join_skewed(
            links, nodes.selectExpr(f"node AS {end}", f"first AS first_{end}"), [end]
        )
    near_duplicates = links.selectExpr(
        "greatest(first_source, first_target)",
        "least(first_source, first_target)",
        "jaccard",
    )
    exact_duplicates = (
        join_skewed(profiles, nodes, ["node"])
        .filter("itself != first")
        .selectExpr("itself", "first", "1D")
    )
    pairs = (
        exact_duplicates.distinct()
        .union(near_duplicates)
        .toDF("later", "earlier", "jaccard")
    )
    return pairs.selectExpr("later.doc_id", "earlier.doc_id AS earlier_id", "jaccard")


def _build_profiles(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its shingle set hash (``node``), and each distinct node with its ``first`` document.

    Identical sets share a node, so exact duplicates are never compared.
    """
    texts = docs.select(
        F.struct(*document_key(), F.col("doc_id").cast("long").alias("doc_id")),
        text_or_empty(),
    )
    schema = "itself struct<id: long, variant: int, doc_id: long>, n_shingles long, node long"
    profiles = store(
        map_batches(
            texts.toDF("itself", "text"),
            _profile_batches,
            schema,
            similarity=similarity,
        )
    )
    return profiles, profiles.filter("n_shingles > 0").groupBy("node").agg(
        F.min("itself").alias("first")
    )


def _build_pivot_members(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one row per candidate set and pivot.

    ``unlike`` holds the set's shingles that the pivot lacks, and ``loose`` flags sets that are not similar to the pivot.
    """
    texts = docs.select(*document_key(), text_or_empty())
    node_pivots = _select_pivots(texts.select("text"), similarity)
    candidate_keys = nodes.join(node_pivots, "node").select(
        "first.id", "first.variant", "pivots"
    )
    candidate_texts = (
        texts.join(candidate_keys, DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .select("pivots", "text")
    )
    shingle_sets = store(
        map_batches(
            candidate_texts,
            _shingle_batches,
            "pivots array<long>, node long, set array<long>",
            similarity=similarity,
        )
    )

    pivot_sets = shingle_sets.selectExpr("node AS pivot", "set AS pivot_set")
    members = join_skewed(
        shingle_sets.select("node", "set", F.explode("pivots").alias("pivot")),
        pivot_sets,
        ["pivot"],
    )
    members = with_columns_evaluated_once(
        members, {"unlike": F.array_except("set", "pivot_set")}
    )
    overlap = (F.size("set") - F.size("unlike")).cast("long")
    total_size = F.size("set") + F.size("pivot_set")
    members = store(
        members.select(
            "pivot",
            "node",
            "set",
            "unlike",
            (~similarity.holds(overlap, total_size)).alias("loose"),
        )
    )
    drop_materialized(node_pivots, shingle_sets)
    return members


def _with_representatives(
    docs: DataFrame, similarity: Similarity, tile_load: int
) -> DataFrame:
    profiles, nodes = _build_profiles(docs, similarity)
    members = _build_pivot_members(docs, nodes, similarity)
    non_pivots = members.filter("node != pivot")
    edges = _find_links_in_tiles(non_pivots, similarity, tile_load, spanning=True).drop(
        "jaccard"
    )
    components = with_component_leaders(
        nodes, edges.union(non_pivots.filter("NOT loose").select("node", "pivot"))
    ).select("node", "leader")
    drop_materialized(members)
    return join_skewed(profiles, components, ["node"], "left").withColumn(
        "leader", F.coalesce("leader", "itself")
    )


def _select_pivots(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each candidate ``node`` with its ``pivots``. Two similar sets always share at least one pivot."""
    schema = "key long, node long, band short, spare int, salt int"
    sketch_columns = ["node", "band", "spare"]
    shared_cells = filter_duplicate_keys(
        map_batches(texts, _sketch_batches, schema, similarity=similarity)
    )
    candidates = store(
        shared_cells.groupBy(*sketch_columns)
        .agg(F.collect_set("key").alias("keys"))
        .filter("size(keys) > spare")
    )

    candidate_cells = candidates.select(*sketch_columns, F.explode("keys").alias("key"))
    cells_with_counts = join_skewed(
        candidate_cells,
        candidate_cells.groupBy("key").count().filter("count > 1"),
        ["key"],
    )
    keys_by_frequency = F.sort_array(F.collect_list(F.struct("count", "key")))[
        "key"
    ].alias("keys")
    ranked = (
        cells_with_counts.groupBy(*sketch_columns)
        .agg(keys_by_frequency, F.sum("count").alias("centrality"))
        .filter("size(keys) > spare")
    )
    join_keys = store(
        ranked.selectExpr(
            "node", "centrality", "explode(slice(keys, 1, size(keys) - spare)) AS key"
        )
    )

    # Use the set that shares the most cells with others as the pivot, since it is likely to match the most sets.
    pivot = F.max_by("node", F.struct("centrality", "node")).alias("pivot")
    buckets = (
        join_keys.groupBy("key")
        .agg(pivot, F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    pivots = store(
        join_skewed(join_keys, buckets, ["key"])
        .groupBy("node")
        .agg(F.collect_set("pivot").alias("pivots"))
    )
    drop_materialized(candidates, join_keys)
    return pivots


def _find_links_in_tiles(
    members: DataFrame, similarity: Similarity, tile_load: int, spanning: bool
) -> DataFrame:
    """Find the links that involve ``loose`` sets within each pivot group.

    If ``spanning`` is true, return only enough links to preserve the connected components.
    """
    target_blocks = math.isqrt(
        int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def count_blocks(side_filter: Column) -> Column:
        """Return a block count that bounds tile size and spreads dense clusters across tasks without creating tiny tiles."""
        load = F.sum(F.when(side_filter, F.size("set") + _SET_LOAD))
        return F.greatest(
            F.ceil(load / tile_load),
            F.least(
                F.ceil(F.count_if(side_filter) / _SMALL_BLOCK), F.lit(target_blocks)
            ),
        )

    join_sides = store(_assign_join_sides(members, similarity))
    grid_keys = ["pivot", "grid"]
    block_counts = [
        count_blocks(F.col("left")).alias("left_blocks"),
        count_blocks(~F.col("left")).alias("right_blocks"),
    ]
    grids = join_sides.groupBy(grid_keys).agg(
        *block_counts, F.expr("min(node) < max(node) AS has_pairs")
    )
    grid_members = join_skewed(
        join_sides,
        grids.filter("has_pairs AND left_blocks * right_blocks > 0"),
        grid_keys,
    )
    left = grid_members.filter("left")
    right = grid_members.filter("NOT left")
    tiles = left.select(*join_sides.columns, left_tiles("node")).union(
        right.select(*join_sides.columns, right_tiles("node"))
    )
    schema = "source long, target long, jaccard double"
    links = store(
        map_groups(
            tiles,
            [*grid_keys, "tile"],
            _link_tile,
            schema,
            similarity=similarity,
            spanning=spanning,
        )
    )
    drop_materialized(join_sides)
    return links


def _assign_join_sides(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each pivot group's sets to the left and right sides of two grids that cover all remaining candidate pairs.

    Shingles unique to one set in the group add to its difference from every other set. A set that exceeds the allowed
    difference is pruned. One that uses more than half of it can only match a ``central`` set, which uses at most half.
    """
    by_shingle = members.select(
        "pivot", "node", F.explode("unlike").alias("shingle")
    ).groupBy("pivot", "shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    members_with_counts = members.join(
        unique_shingles.groupBy("pivot", "node").count(), ["pivot", "node"], "left"
    ).fillna(0, "count")
    max_difference = similarity.max_difference(F.size("set") - F.col("count"))
    candidates = members_with_counts.filter(
        F.col("count") <= max_difference
    ).withColumn("central", 2 * F.col("count") <= max_difference)
    sides_expr = """stack(4,
        0, true, loose AND central,      0, false, true,
        1, true, loose AND NOT central,  1, false, central AND NOT loose) AS (grid, left, takes_part)"""
    return (
        candidates.selectExpr("pivot", "node", "set", "loose", sides_expr)
        .filter("takes_part")
        .drop("takes_part")
    )


def _profile_batches(batches: Batches, similarity: Similarity) -> Batches:
    for chunk in iter_chunks(batches):
        shingles, offsets = build_shingle_sets(chunk["text"], similarity.words)
        profiles = chunk.drop_columns("text").append_column(
            "n_shingles", np.diff(offsets)
        )
        yield profiles.append_column("node", hash_shingle_sets(shingles, offsets))


def _shingle_batches(batches: Batches, similarity: Similarity) -> Batches:
    for chunk in iter_chunks(batches):
        shingles, offsets = build_shingle_sets(chunk["text"], similarity.words)
        shingle_sets = to_list_array(shingles.view(np.int64), offsets)
        yield pa.record_batch(
            {
                "pivots": chunk["pivots"],
                "node": hash_shingle_sets(shingles, offsets),
                "set": shingle_sets,
            }
        )


def _sketch_batches(batches: Batches, similarity: Similarity) -> Batches:
    for batch in iter_chunks(batches, max_bytes=2**23):
        yield add_salt(
            pa.concat_batches(
                [
                    _build_sketch_cells(chunk["text"], similarity)
                    for chunk in iter_chunks([batch])
                ]
            )
        )


def _build_sketch_cells(texts: pa.Array, similarity: Similarity) -> pa.RecordBatch:
    """Return one row per parity sketch cell of each distinct shingle set.

    A pair is joined in the band of its smaller set, so each set is also sketched in any lower band that could hold a match.
    """
    shingles, offsets = build_shingle_sets(texts, similarity.words)
    sizes = np.diff(offsets)
    nodes = hash_shingle_sets(shingles, offsets)
    distinct_rows = np.unique(nodes, return_index=True)[1]
    min_bands, max_bands = np.searchsorted(
        _BAND_UPPER_BOUNDS,
        [similarity.smallest_partner(sizes[distinct_rows]), sizes[distinct_rows]],
    )
    band_counts = np.where(sizes[distinct_rows] > 0, max_bands - min_bands + 1, 0)
    rows = np.repeat(distinct_rows, band_counts)
    bands = concat_ranges(min_bands, band_counts)

    upper_bounds = _BAND_UPPER_BOUNDS[bands]
    widths = (similarity.max_difference(upper_bounds) * _CELLS_PER_DIFFERENCE).astype(
        np.int64
    ) + _EXTRA_CELLS
    spare_counts = (
        widths - similarity.max_difference(np.minimum(sizes[rows], upper_bounds)) - 1
    )
    band_shingles = shingles[concat_ranges(offsets[rows], sizes[rows])]
    cells = build_parity_sketches(
        band_shingles, band_shingles, lengths_to_offsets(sizes[rows]), widths
    )
    sketch_columns = {
        "node": nodes[rows],
        "band": bands.astype(np.int16),
        "spare": spare_counts.astype(np.int32),
    }
    keys = (cells + mix64(concat_ranges(bands << 32, widths))).view(np.int64)
    return pa.record_batch(
        {"key": keys}
        | {name: np.repeat(values, widths) for name, values in sketch_columns.items()}
    )


def _link_tile(tile: pa.Table, similarity: Similarity, spanning: bool) -> pa.Table:
    links = np.fromiter(
        _iter_tile_links(tile, similarity, spanning),
        [("source", "i8"), ("target", "i8"), ("jaccard", "f8")],
    )
    return pa.table({name: links[name] for name in links.dtype.names})


def _iter_tile_links(
    tile: pa.Table, similarity: Similarity, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    (shingles, offsets), nodes = flatten_lists(tile["set"]), tile["node"].to_numpy()
    shingles = shingles.view(np.uint64)
    sizes = np.diff(offsets)
    is_left = tile["left"].to_numpy()
    width = similarity.max_difference(int(sizes.max())) * _BITS_PER_DIFFERENCE // 64 + 1
    sketches = build_parity_sketches(
        1 << (shingles & 63), shingles, offsets, np.full(len(tile), width)
    ).reshape(-1, width)
    shingle_sets = np.split(shingles, offsets[1:-1])

    component_ids = np.where(tile["loose"].to_numpy(), nodes, tile["pivot"].to_numpy())
    for left in np.flatnonzero(is_left):
        candidates = np.flatnonzero(~is_left & (component_ids != component_ids[left]))
        hamming_distances = np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(
            axis=1, dtype=np.int64
        )
        order = np.argsort(hamming_distances)
        total_sizes = sizes[candidates] + sizes[left]
        candidates = candidates[
            order[
                similarity.holds((total_sizes - hamming_distances) // 2, total_sizes)[
                    order
                ]
            ]
        ]
        while len(candidates):
            right, candidates = candidates[0], candidates[1:]
            overlap = len(
                np.intersect1d(
                    shingle_sets[left], shingle_sets[right], assume_unique=True
                )
            )
            total_size = sizes[left] + sizes[right]
            if similarity.holds(overlap, total_size):
                yield *sorted(nodes[[left, right]]), overlap / (total_size - overlap)
                if spanning:
                    component_ids[component_ids == component_ids[right]] = (
                        component_ids[left]
                    )
                    candidates = candidates[
                        component_ids[candidates] != component_ids[left]
                    ]
