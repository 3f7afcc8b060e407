"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.llm.arrays import concat_ranges, find_run_offsets
from rainfare.operators.graphs import connected_components
from rainfare.operators.keyed import join_skewed
from rainfare.operators.sequences import with_running_total
from rainfare.session import scoped_settings
from rainfare.sinks.workspace import materialize, drop_materialized

DOCUMENT_KEY_COLUMNS = ["id", "variant"]

_MAX_ID = 2**63 - 1
_SAMPLE_HASH_RANGE = 2**52
_KEYS_PER_BLOCK = 256

# Duplicate rows are numbered in blocks of 4,096.
_BLOCK_BITS = 12


def store(df: DataFrame) -> DataFrame:
    """Materialize an intermediate DataFrame in the shared workspace and clean up its shuffle files immediately."""
    with scoped_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, for operators that decode the text."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> list[Column]:
    """Return the non-null ``DOCUMENT_KEY_COLUMNS`` that identify and order documents.

    Null ids sort last. Different texts with the same id are separate documents, ordered by hash. Rows with the same
    id and text count as one document.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.hash("text").alias("variant"),
    ]


def join_on_document_key(
    docs: DataFrame, other: DataFrame, how: str = "left"
) -> DataFrame:
    """Nest ``docs`` in a ``doc`` struct to avoid name collisions, and join to ``other`` on ``DOCUMENT_KEY_COLUMNS``."""
    return docs.select(F.struct("*").alias("doc"), *document_key()).join(
        other, DOCUMENT_KEY_COLUMNS, how
    )


def flatten_doc_struct(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct and append ``new_columns``, replacing any field with the same name."""
    columns = {
        name.lower(): F.col("doc")[name].alias(name)
        for name in df.schema["doc"].dataType.names
    }
    return df.select(
        *(
            columns | {name: column.alias(name) for name, column in new_columns.items()}
        ).values()
    )


def stratified_sample(
    df: DataFrame, stratum: Column, counts: Mapping[object, int], size: int
) -> DataFrame:
    """Sample up to ``size`` rows by the hash column ``draw``, about evenly across strata with known row ``counts``."""
    fractions = {value: size / len(counts) / count for value, count in counts.items()}
    fraction = F.create_map(*(F.lit(x) for entry in fractions.items() for x in entry))[
        stratum
    ]
    return (
        df.filter(
            F.pmod("draw", F.lit(_SAMPLE_HASH_RANGE)) < fraction * _SAMPLE_HASH_RANGE
        )
        .orderBy("draw")
        .limit(size)
    )


def find_duplicate_hashes(df: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of the values that occur more than once in the hash column ``draw``."""
    return store(df.groupBy("draw").count().filter("count > 1").select("draw"))


def rehash_duplicates(df: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Rehash the ``draw`` values found by ``find_duplicate_hashes`` so that any number of duplicates spreads evenly.

    Rows sharing a hash are numbered in bounded blocks, and the row number is mixed into the hash, so the new hashes do
    not depend on partitioning. They are materialized so that a retried task sees the same row for each hash.
    """
    if duplicate_hashes.isEmpty():
        return df
    duplicates = store(
        df.join(duplicate_hashes, "draw", "semi").withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    numbered = with_running_total(
        duplicates,
        ["draw"],
        ["_row"],
        F.shiftright("_row", _BLOCK_BITS),
        F.lit(1),
        "_copy",
    )
    rehashed = store(
        numbered.withColumn("draw", F.xxhash64("draw", "_copy")).select(df.columns)
    )
    drop_materialized(duplicates)
    return df.join(duplicate_hashes, "draw", "anti").unionByName(rehashed)


def with_start_positions(df: DataFrame, key_col: str, size_col: str) -> DataFrame:
    """Add ``position``, the exclusive prefix sum of ``size_col`` ordered by the unique integer ``key_col``.

    The sum is computed in two levels so that no single task processes every key.
    """
    with_block_ids = df.withColumn("_block", F.floor(F.col(key_col) / _KEYS_PER_BLOCK))
    block_sizes = with_block_ids.groupBy("_block").agg(F.sum(size_col).alias("_size"))
    block_offsets = block_sizes.select(
        "_block",
        (F.sum("_size").over(Window.orderBy("_block")) - F.col("_size")).alias(
            "_before"
        ),
    )
    offset_in_block = F.sum(size_col).over(
        Window.partitionBy("_block").orderBy(key_col)
    ) - F.col(size_col)
    return with_block_ids.join(block_offsets, "_block").select(
        *df.columns, (F.col("_before") + offset_in_block).alias("position")
    )


def add_salt(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add the ``salt`` for ``filter_duplicate_keys``, splitting a batch's rows per ``key`` into groups of two or three.

    This reduces key skew as much as a partial aggregation would, while every duplicate remains detectable. Salts are
    stable across task retries as long as the input order is, which holds when reading a materialized table.
    """
    keys = batch["key"].to_numpy()
    order = np.argsort(keys, kind="stable")
    salt = np.empty(len(keys), np.int32)
    counts = np.diff(find_run_offsets(keys[order]))
    salt[order] = np.minimum(
        concat_ranges(0, counts) // 2, np.repeat(np.maximum(counts // 2 - 1, 0), counts)
    )
    return batch.append_column("salt", salt)


def filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, in a single shuffle. Expects rows salted by ``add_salt``."""
    with_counts = df.withColumn(
        "_rows", F.count("*").over(Window.partitionBy("key", "salt"))
    )
    return with_counts.filter("_rows > 1").drop("salt", "_rows")


def left_tiles(draw: Column | str) -> Column:
    """Replicate a record to every ``tile`` in its row of a ``left_blocks`` by ``right_blocks`` grid.

    When joined with ``right_tiles``, each pair of left and right records occurs in exactly one tile of bounded size.
    """
    first_tile = F.pmod(draw, "left_blocks") * F.col("right_blocks")
    return F.explode(
        F.sequence(first_tile, first_tile + F.col("right_blocks") - 1)
    ).alias("tile")


def right_tiles(draw: Column | str) -> Column:
    """Replicate a record to every ``tile`` in its column of the grid used by ``left_tiles``."""
    last_tile = F.col("left_blocks") * F.col("right_blocks") - 1
    return F.explode(
        F.sequence(F.pmod(draw, "right_blocks"), last_tile, "right_blocks")
    ).alias("tile")


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each ``node``'s ``leader``: the minimum ``first`` value in its connected component under ``edges``."""
    components = store(
        nodes.select("node", "first").join(connected_components(edges), "node")
    )
    leaders = components.groupBy("component").agg(F.min("first").alias("leader"))
    node_leaders = store(
        join_skewed(components, leaders, ["component"]).select("node", "leader")
    )
    drop_materialized(components)
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )
