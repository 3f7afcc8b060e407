"""Numeric column profiling. Each profile takes a single scan and shuffles one row per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.numeric import finite, is_finite
from rainfare.operators.columns import union_by_name

# This sketch size keeps the normalized rank error below 0.0001 with 99% confidence.
_SKETCH_SIZE = 32_768
_MERGE_GROUPS = 512


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with null, NaN, infinite, finite and negative counts and the finite min and max."""

    def column_stats(name: str) -> Column:
        value = f"double(`{name}`)"
        finite_filter = f"FILTER (WHERE {finite(name)})"
        metrics = [
            f"count_if({value} IS NULL) AS null_count",
            f"count_if(isnan({value})) AS nan_count",
            f"count_if(abs({value}) = double('inf')) AS infinite_count",
            f"count(*) {finite_filter} AS finite_count",
            f"count_if({value} < 0) {finite_filter} AS negative_count",
            f"min({value}) {finite_filter} AS finite_min",
            f"max({value}) {finite_filter} AS finite_max",
        ]
        return F.struct(F.lit(name).alias("column_name"), *map(F.expr, metrics))

    return df.agg(F.array(*map(column_stats, columns)).alias("screens")).select(
        F.inline("screens")
    )


def positive_quantiles(
    df: DataFrame, measures: Sequence[str], per_milles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles over the finite, positive values of each measure. Estimates are always observed values.

    Each task builds one KLL sketch per measure. Sketches are merged in two stages because a very large scan
    produces too many for a single task.
    """

    def build_sketch(name: str) -> Column:
        positive_value = F.when(
            is_finite(name) & (F.col(name) > 0), F.col(name).cast("double")
        )
        return F.kll_sketch_agg_double(positive_value, _SKETCH_SIZE).alias(name)

    sketches = [build_sketch(name) for name in measures]
    partial_sketches = df.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(*sketches)
    # Empty sketches keep every measure in the result even when the input has no rows.
    empty_sketches = df.filter("false").agg(*sketches)
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([per_mille / 1000 for per_mille in per_milles])
    )
    return (
        union_by_name(partial_sketches, empty_sketches)
        .unpivot("merge_group", list(measures), "measure", "sketch")
        .groupBy("measure")
        .agg(F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .select(
            "measure",
            "value_count",
            F.when(F.col("value_count") > 0, estimates).alias("estimates"),
        )
        .select(
            "*", F.posexplode(F.lit(list(per_milles))).alias("position", "per_mille")
        )
        .select(
            "measure",
            "per_mille",
            "value_count",
            F.get("estimates", "position").alias("estimate"),
        )
    )
