"""Expressions over doubles that may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_CENT = 0.005


def finite(*columns: str) -> str:
    """Build a SQL predicate that is true if all columns are finite, and false (never null) for null, NaN or infinity.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    conditions = " AND ".join(f"abs(`{name}`) < double('inf')" for name in columns)
    return f"(({conditions}) IS TRUE)"


def is_finite(*columns: str) -> Column:
    """Return the ``finite`` predicate as a column expression."""
    return F.expr(finite(*columns))


def amounts_differ(left: Column, right: Column) -> Column:
    """Check whether two monetary amounts differ by more than half a cent."""
    return F.abs(left - right) > HALF_CENT


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
