"""Data quality gates that a weather series must pass before a run can use it.

The gates check, in order, for a bad header, no accepted observations, missing hours in the period
and duplicate hours. Rejected rows alone do not fail a run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.operators.columns import union_by_name
from rainfare.operators.gates import GateError, require_no_rows
from rainfare.policy import DEFAULT_PERIOD, Period
from rainfare.sources.weather_exports import BAD_HEADER, audit_headers, parse_exports
from rainfare.weather.calendar import hour_number
from rainfare.weather.series import calendar_gaps
from rainfare.weather.validation import accepted_weather

EMPTY = "empty"
CALENDAR_GAP = "calendar_gap"
DUPLICATE_HOUR = "duplicate_hour"
PASS = "pass"


def evaluate_gates(exports: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return a verdict for each exported series: the first gate it fails for the period, or 'pass'."""
    hourly_counts = _aggregate_observed_hours(
        accepted_weather(parse_exports(exports), period), ["series"], period
    )
    verdict = (
        F.when(F.col("bad_header_files") > 0, BAD_HEADER)
        .when(F.col("accepted_lines") == 0, EMPTY)
        .when(F.col("calendar_gaps") > 0, CALENDAR_GAP)
        .when(F.col("duplicate_hours") > 0, DUPLICATE_HOUR)
        .otherwise(PASS)
    )
    return (
        union_by_name(audit_headers(exports).select("series", "passes"), hourly_counts)
        .groupBy("series")
        .agg(
            F.count("passes").alias("file_count"),
            F.count_if(~F.col("passes")).alias("bad_header_files"),
            *_coverage_counts(period),
        )
        .withColumn("verdict", verdict)
    )


def require_usable_series(
    observations: DataFrame, period: Period = DEFAULT_PERIOD
) -> None:
    """Raise ``GateError`` unless one location's accepted observations cover the period with no duplicate hours.

    A single aggregation evaluates all three gates. Sample rows for the error message are fetched only on failure.
    """
    coverage = (
        _aggregate_observed_hours(observations, [], period)
        .agg(*_coverage_counts(period))
        .first()
    )
    if not coverage.accepted_lines:
        raise GateError(EMPTY, "there is no accepted weather observation")
    if coverage.calendar_gaps:
        series_df = observations.select(F.lit("").alias("series"), "observed_at")
        gaps = calendar_gaps(series_df, series_df, period).select("pickup_hour", "kind")
        require_no_rows(
            gaps,
            CALENDAR_GAP,
            f"pickup hours lack a weather observation in {coverage.calendar_gaps} cases",
        )
    if coverage.duplicate_hours:
        require_unique_hours(observations)


def require_unique_hours(observations: DataFrame) -> None:
    """Raise ``GateError`` if one location's observations contain duplicate hours, even with identical values."""
    duplicates = (
        observations.groupBy("observed_at")
        .agg(F.expr("count(*) AS lines"))
        .filter("lines > 1")
    )
    require_no_rows(
        duplicates, DUPLICATE_HOUR, "repeated weather hours would multiply trips"
    )


def _aggregate_observed_hours(
    observations: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """For each observed hour, count its rows (``lines``) and the period hours it starts or ends (``needs_met``)."""
    hour_index = hour_number("observed_at", period)
    boundaries_covered = (hour_index < period.hours).cast("int") + (
        hour_index > 0
    ).cast("int")
    return observations.groupBy(*keys, "observed_at").agg(
        F.count("*").alias("lines"), boundaries_covered.alias("needs_met")
    )


def _coverage_counts(period: Period) -> list[Column]:
    return [
        F.expr("coalesce(sum(lines), 0) AS accepted_lines"),
        F.expr(f"{2 * period.hours} - coalesce(sum(needs_met), 0) AS calendar_gaps"),
        F.expr("count_if(lines > 1) AS duplicate_hours"),
    ]
