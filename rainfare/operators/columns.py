"""Helpers for adding, restructuring and validating DataFrame columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated once per row.

    Catalyst's predicate pushdown inlines a projected expression into every condition that references it,
    so ten rules on a parsed timestamp would parse it ten times. Generator output cannot be inlined,
    and a single-row generator stays within whole-stage codegen.
    """
    replaced = ", ".join(f"`{name}`" for name in columns if name in df.columns)
    values = F.struct(*(expression.alias(name) for name, expression in columns.items()))
    return df.select(
        F.expr(f"* EXCEPT ({replaced})" if replaced else "*"), F.inline(F.array(values))
    )


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def pack_tables(**tables: DataFrame) -> DataFrame:
    """Union tables, wrapping each row in a struct column named after its table, so they can share one stream."""
    return union_by_name(
        *(df.select(F.struct("*").alias(name)) for name, df in tables.items())
    )


def unpack_table(packed_df: DataFrame, name: str) -> DataFrame:
    """Extract the named table from the output of ``pack_tables``."""
    return packed_df.filter(F.isnotnull(name)).select(f"{name}.*")


def require_columns(df: DataFrame, required: Sequence[str], table_name: str) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )
