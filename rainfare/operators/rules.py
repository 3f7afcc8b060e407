"""Tag rows with the validation rules they violate, then filter and count by those tags."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.operators.columns import union_by_name, with_columns_evaluated_once

REASONS_COLUMN = "rejection_reasons"


class Rule(NamedTuple):
    """A named condition, as a Column or SQL string. True is a violation; false and null are not."""

    name: str
    condition: Column | str


def tag(df: DataFrame, rules: Sequence[Rule], into: str = REASONS_COLUMN) -> DataFrame:
    """Add an array column with the names of all violated rules, in rule order. No rows are dropped."""
    names = [name for name, _ in rules]
    if len(set(names)) < len(names) or any(not name or "," in name for name in names):
        raise ValueError("rule names must be distinct, non-empty and free of commas")
    failed = F.concat_ws(
        ",",
        *(
            F.when(F.expr(cond) if isinstance(cond, str) else cond, name)
            for name, cond in rules
        ),
    )
    # Most rows pass every rule, so use a constant empty array instead of building one per row.
    tags = F.when(_any_fires(rules), F.split(failed, ",")).otherwise(F.expr("array()"))
    return with_columns_evaluated_once(df, {into: tags})


def filter_passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, without the cost of building tags."""
    return df.filter(~_any_fires(rules))


def _any_fires(rules: Sequence[Rule]) -> Column:
    sql_condition = " OR ".join(
        f"({cond})" for _, cond in rules if isinstance(cond, str)
    )
    column_conditions = (cond for _, cond in rules if not isinstance(cond, str))
    return reduce(or_, column_conditions, F.expr(sql_condition or "false")).eqNullSafe(
        True
    )


def is_rejected() -> Column:
    """Return a predicate that is true for tagged rows with any rejection reason."""
    return F.size(REASONS_COLUMN) > 0


def accepted(tagged_df: DataFrame) -> DataFrame:
    """Return the tagged rows with no rejection reasons."""
    return tagged_df.filter(~is_rejected())


def filter_rejected(tagged_df: DataFrame) -> DataFrame:
    """Return the tagged rows with at least one rejection reason."""
    return tagged_df.filter(is_rejected())


def filter_by_reason(tagged_df: DataFrame, reason: str) -> DataFrame:
    """Return the tagged rows whose rejection reasons include ``reason``."""
    return tagged_df.filter(F.array_contains(REASONS_COLUMN, reason))


def format_reasons(column: str = REASONS_COLUMN) -> Column:
    """Join the tags into a comma-separated string ('' if there are none), keeping the column name."""
    return F.array_join(column, ",").alias(column)


def count_reason_combinations(tagged_df: DataFrame) -> DataFrame:
    """Return ``row_count`` per combination of reasons. Output size is bounded by the rules, not the data volume."""
    counts = tagged_df.groupBy(format_reasons()).agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        REASONS_COLUMN, F.array_remove(F.split(REASONS_COLUMN, ","), "")
    )


def reason_counts(tagged_df: DataFrame) -> DataFrame:
    """Return ``flagged_rows`` per observed ``reason``. A row is counted once for each of its reasons."""
    reasons = tagged_df.select(F.explode(REASONS_COLUMN).alias("reason"))
    return reasons.groupBy("reason").agg(F.count("*").alias("flagged_rows"))


def reconciled_reason_counts(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return reason counts and raw, accepted and rejected totals for each tagged input, scanning each once."""
    counts = [
        count_reason_combinations(df).withColumn("source_table", F.lit(name))
        for name, df in inputs.items()
    ]
    source_window = Window.partitionBy("source_table")
    raw_rows = F.sum("row_count").over(source_window)
    rejected_rows = F.sum(F.when(is_rejected(), F.col("row_count"))).over(source_window)
    totals = {
        "raw_rows": raw_rows,
        "accepted_rows": raw_rows - rejected_rows,
        "rejected_rows": rejected_rows,
    }
    return (
        union_by_name(*counts)
        .withColumns(totals)
        .withColumn("reason", F.explode(REASONS_COLUMN))
        .groupBy("source_table", "reason")
        .agg(
            F.sum("row_count").alias("flagged_rows"),
            *(F.max(name).alias(name) for name in totals),
        )
        .orderBy("source_table", "reason")
    )


def reason_overlap(tagged_df: DataFrame) -> DataFrame:
    """For each pair of co-occurring reasons, count the rows with both and the rows with only those reasons.

    Pairs are generated after aggregation, so the cost of pairing does not grow with the data volume.
    """
    reasons_in_pair = F.when(F.col("reason_a") == F.col("reason_b"), 1).otherwise(2)
    exclusive_count = F.when(
        F.size(REASONS_COLUMN) == reasons_in_pair, F.col("row_count")
    ).otherwise(0)
    return (
        count_reason_combinations(filter_rejected(tagged_df))
        .withColumn("reason_a", F.explode(REASONS_COLUMN))
        .withColumn("reason_b", F.explode(REASONS_COLUMN))
        .filter("reason_a <= reason_b")
        .groupBy("reason_a", "reason_b")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(exclusive_count).alias("exclusive_count"),
        )
    )
