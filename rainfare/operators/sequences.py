"""Skew-tolerant window calculations over the ordered rows of each key.

A window partitioned only by key sorts all rows of a hot key in one task. This module splits each key's rows into
*blocks* that follow the sort order, for example by hour. Windows run within each block, and the cross-block step
processes at most two rows per block. ``with_bounded_blocks`` splits oversized blocks further.

``block`` must be non-decreasing in ``order_by`` order, ``order_by`` must be unique within a key, and keys and
blocks must be non-null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.sinks.workspace import materialize

ROWS_PER_BLOCK = 1_000_000


def with_bounded_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Add a ``block`` ID based on the integer ``bucket``, with at most about ``ROWS_PER_BLOCK`` rows per key and block.

    A stuck clock can put any number of rows into one hour. Oversized buckets are range-partitioned on ``order_by``
    and materialized, because Spark resamples the range boundaries on every evaluation. If given, ``sizing_df`` is
    used to count bucket sizes. It should be a superset of ``rows`` that is cheaper to scan, such as a log before
    deduplication.
    """
    block_keys = [*keys, "block"]
    counts = (
        (rows if sizing_df is None else sizing_df)
        .withColumn("block", bucket)
        .groupBy(block_keys)
        .count()
    )
    skewed = counts.filter(F.col("count") > ROWS_PER_BLOCK)
    df = rows.withColumn("block", bucket)
    (skewed_row_count,) = skewed.agg(F.sum("count")).first()
    if not skewed_row_count:
        return df
    skewed = materialize(skewed)
    n_splits = math.ceil(skewed_row_count / ROWS_PER_BLOCK)
    repartitioned = df.join(skewed, block_keys, "left_semi").repartitionByRange(
        n_splits, *keys, *order_by
    )
    split_df = materialize(
        repartitioned.withColumn(
            "block", F.col("block") * n_splits + F.spark_partition_id()
        )
    )
    return (
        df.join(skewed, block_keys, "left_anti")
        .withColumn("block", F.col("block") * n_splits)
        .unionByName(split_df)
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    previous = F.lag(F.struct(*columns))

    flagged = (
        rows.withColumn("_block", block)
        .withColumns(
            {
                "previous": previous.over(block_window),
                "_closes": F.lead("_block").over(block_window).isNull(),
            }
        )
        .withColumn("_opens", F.isnull("previous"))
    )
    first_rows = (
        flagged.filter("_opens OR _closes")
        .withColumn("previous", previous.over(key_window))
        .filter("_opens")
    )
    return (
        flagged.filter("NOT _opens")
        .unionByName(first_rows)
        .drop("_block", "_opens", "_closes")
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value: Column,
    into: str,
) -> DataFrame:
    """Add the running total of ``value`` per key, including the current row. ``value`` must be non-null."""
    df = rows.withColumns({"_block": block, "_value": value})
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*keys, "_block")
        .agg(F.sum("_value").alias("_total"))
        .select(
            *keys,
            "_block",
            F.coalesce(F.sum("_total").over(offset_window), F.lit(0)).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_offset") + F.sum("_value").over(running_window)
    return df.join(offsets, [*keys, "_block"]).select(
        *rows.columns, running_total.alias(into)
    )
