"""Normalise timestamp columns regardless of their source data type."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from rainfare.functions.clock import parse_local_timestamp
from rainfare.operators.columns import with_columns_evaluated_once


def with_instants(
    df: DataFrame,
    source_columns: Mapping[str, str],
    to_instant: Callable[[str], Column],
) -> DataFrame:
    """Add a TIMESTAMP column for each key of ``source_columns``, from a TIMESTAMP, TIMESTAMP_NTZ or string column.

    ``to_instant`` converts a TIMESTAMP_NTZ column to TIMESTAMP. Unparseable strings become null instead of raising.
    """
    parsed, instants = {}, {}
    for name, source in source_columns.items():
        match df.schema[source].dataType:
            case TimestampType():
                instants[name] = F.col(source)
            case TimestampNTZType():
                instants[name] = to_instant(source)
            case _:
                parsed[name] = parse_local_timestamp(F.col(source).cast("string"))
                instants[name] = to_instant(name)
    return with_columns_evaluated_once(
        with_columns_evaluated_once(df, parsed) if parsed else df, instants
    )
