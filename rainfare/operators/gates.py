"""Data quality gates that fail the run instead of rejecting individual rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ERROR_EXAMPLES = 5


class GateError(ValueError):
    """Raised when a data quality gate fails. ``verdict`` is a machine-readable error code."""

    def __init__(self, verdict: str, detail: str) -> None:
        super().__init__(f"{verdict}: {detail}")
        self.verdict = verdict


def require_no_rows(violations: DataFrame, verdict: str, message: str) -> None:
    """Raise ``GateError`` with sample rows if an audit table is not empty. See that table for the full list."""
    row_json = F.to_json(
        F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"}
    )
    examples = (
        violations.select(row_json.alias("example"))
        .orderBy("example")
        .take(MAX_ERROR_EXAMPLES)
    )
    if examples:
        raise GateError(
            verdict,
            f"{message}, for example {', '.join(row.example for row in examples)}",
        )


def require_same_rows(expected: DataFrame, actual: DataFrame, table_name: str) -> None:
    """Raise ``GateError`` unless both tables have the same rows, including duplicates, in the columns of ``expected``.

    Compares row counts and sums of 64-bit row hashes to avoid shuffling either table.
    """
    columns = expected.columns
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
    signed = expected.select(F.lit(-1).alias("sign"), row_hash.alias("hash")).union(
        actual.select(F.lit(1), row_hash)
    )
    count_diff, checksum_diff = signed.agg(
        F.sum("sign"), F.sum(F.col("sign") * F.col("hash"))
    ).first()
    if count_diff or checksum_diff:
        raise GateError(
            "rows_differ",
            f"{table_name} does not hold the expected rows ({count_diff:+d} in number)",
        )
