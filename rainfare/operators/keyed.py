"""Key-based deduplication and join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key, plus any additional per-key aggregates.

    Uses an aggregation instead of a ranking window, so each task shuffles one row per key even for hot keys.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    top_row = F.max_by(F.struct(*value_columns), sort_key).alias("_best")
    grouped = rows.groupBy(*keys).agg(
        top_row, *(value.alias(name) for name, value in aggregates.items())
    )
    return grouped.select(*keys, "_best.*", *aggregates)


def prefer_lowest(column: str) -> Column:
    """Return a sort key that ranks the lowest integer highest. Unlike negation, bitwise NOT cannot overflow."""
    return F.bitwise_not(column)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe key equality, keeping one copy of the key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that stays parallel when ``rows`` is skewed on the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from the join's own shuffle.
    A redundant join key prevents Spark from reusing the partitioning of an upstream aggregation on either side.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    hashes_match = F.hash(*right_keys) == F.hash(*right_keys.values())
    return rows.join(
        lookup.withColumnsRenamed(right_keys), [*conditions, hashes_match], how
    ).drop(*right_keys.values())


def semi_join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key appears in ``lookup``, treating null keys as equal."""
    return join_null_safe(rows, lookup.select(*keys).distinct(), keys, "left_semi")


def anti_join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not appear in ``lookup``, treating null keys as equal."""
    return join_null_safe(rows, lookup.select(*keys).distinct(), keys, "left_anti")
