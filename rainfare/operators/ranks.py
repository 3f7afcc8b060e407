"""Exact medians and other order statistics per group, without loading a whole group into one task.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. This module instead
counts each distinct value and sums the counts into a histogram with narrow logarithmic bins, at most a few
thousand per group. The histogram locates the bin containing a requested rank, and only that bin is sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.operators.keyed import join_null_safe

# Each bin has a relative width of about 1.6%.
_BINS_PER_LOG_UNIT = 64


def nearest_rank(percent: int) -> str:
    """Return the SQL expression for a percentile's nearest rank (no interpolation), for ``values_at_ranks``."""
    return f"ceil(value_count * {percent} / 100)"


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_column: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with ``value_count`` and, for each name in ``ranks``, the value at that rank.

    Each rank is a SQL expression over ``value_count``, 1-based in ascending order. Values must be finite.
    """
    value_counts = (
        df.groupBy(*keys, F.col(value_column).alias("_value"))
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_bin",
            F.expr(
                f"floor(signum(_value) * log1p(abs(_value)) * {_BINS_PER_LOG_UNIT})"
            ),
        )
    )
    group_window = Window.partitionBy(*keys)
    target_bins = (
        value_counts.groupBy(*keys, "_bin")
        .agg(F.sum("_copies").alias("_size"))
        .withColumn(
            "_before_bin",
            F.sum("_size").over(group_window.orderBy("_bin")) - F.col("_size"),
        )
        .withColumn("value_count", F.sum("_size").over(group_window))
        .filter(
            " OR ".join(
                f"({rank}) - _before_bin BETWEEN 1 AND _size" for rank in ranks.values()
            )
        )
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy("_value")
    rank_aggregates = [
        F.expr(
            f"max(_value) FILTER (WHERE ({rank}) - _before BETWEEN 1 AND _copies)"
        ).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        join_null_safe(value_counts, target_bins, [*keys, "_bin"])
        # Each group has only a few target bins, so the window and the aggregation can share one shuffle.
        .repartition(*keys)
        .withColumn(
            "_before",
            F.sum("_copies").over(bin_window) + F.expr("_before_bin - _copies"),
        )
        .groupBy(*keys, "value_count")
        .agg(*rank_aggregates)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return ``value_count`` and ``median`` per group, averaging the two middle values for even counts."""
    middle_values = values_at_ranks(
        df,
        keys,
        value_column,
        {"_low": nearest_rank(50), "_high": "value_count div 2 + 1"},
    )
    return middle_values.select(
        *keys, "value_count", F.expr("(_low + _high) / 2 AS median")
    )
