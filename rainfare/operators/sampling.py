"""Deterministic random sampling, independent of row order and partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(
    df: DataFrame, group_key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per group, uniformly and without replacement, numbered by ``sample_number``.

    Each row gets an exponentially distributed score derived from a hash of its values, and the lowest scores are
    selected. Duplicate rows are aggregated first but still sampled independently: the gaps between the sorted
    scores of n duplicates are exponential with rates n, n - 1 and so on, so only the lowest ``size`` scores need
    to be generated. Spark applies the final rank limit in each task before the shuffle.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1: {size}")
    columns = df.columns
    row_count = F.col("_copies")

    def append_next_score(acc, rank):
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns), rank), 11
        )
        gap = -F.log((bits + 1) / 2.0**53) / (row_count - rank + 1)
        return F.array_append(
            acc, F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) + gap
        )

    ranks = F.sequence(F.lit(1), F.least(row_count, F.lit(size)))
    scores = F.aggregate(ranks, F.array().cast("array<double>"), append_next_score)
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .select(*columns, F.explode(scores).alias("_time"))
        .withColumn(
            "sample_number",
            F.row_number().over(Window.partitionBy(group_key).orderBy("_time")),
        )
        .filter(F.col("sample_number") <= size)
        .drop("_time")
    )
