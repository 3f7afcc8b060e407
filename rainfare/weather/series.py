"""Audit and repair hourly weather series: duplicate hours, gaps, outages and overlapping downloads.

``observations`` are accepted rows with ``series`` and ``observed_at`` columns. Every function first reduces them
to one row per series and hour, so downstream cost scales with the time range of a series rather than with how
often it was downloaded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions import clock
from rainfare.operators.columns import union_by_name
from rainfare.operators.keyed import top_row_per_key
from rainfare.operators.sequences import with_previous
from rainfare.policy import DEFAULT_PERIOD, Period
from rainfare.weather.calendar import hour_number, hour_start

SERIES_HOUR_KEY = ("series", "observed_at")
MEASURES = ("temperature_2m", "weather_code", "precipitation")

# Deduplication keeps the latest download, breaking ties by greatest file name and then by highest line number.
SOURCE_PRECEDENCE = ("fetched_at", "file_name", "line_number")


def duplicate_hours(observations: DataFrame) -> DataFrame:
    """Find duplicate hours within each series and flag those with conflicting values."""

    def has_conflict(column: str) -> Column:
        partly_null = F.count(column).between(1, F.count("*") - 1)
        return partly_null | ~F.min(column).eqNullSafe(F.max(column))

    return (
        observations.groupBy(*SERIES_HOUR_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.greatest(*map(has_conflict, MEASURES)).alias("conflicting"),
        )
        .filter("line_count > 1")
    )


def resolve_conflicts(observations: DataFrame) -> DataFrame:
    """Return the highest-precedence row for each series and hour, with the number of candidate rows."""
    projected_df = observations.select(*SERIES_HOUR_KEY, *SOURCE_PRECEDENCE, *MEASURES)
    return top_row_per_key(
        projected_df, SERIES_HOUR_KEY, SOURCE_PRECEDENCE, candidate_count=F.count("*")
    )


def merge_resolved(hours: DataFrame) -> DataFrame:
    """Merge ``resolve_conflicts`` results from separate batches. Equivalent to resolving all rows at once."""
    return top_row_per_key(
        hours,
        SERIES_HOUR_KEY,
        SOURCE_PRECEDENCE,
        candidate_count=F.sum("candidate_count"),
    )


def calendar_gaps(
    observations: DataFrame, all_series: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find the pickup hours with a missing observation for each series in ``all_series``.

    Each hour requires an observation at its start (kind 'instantaneous') and at its end (kind 'precipitation').
    """
    observed_hours = observations.select(
        "series", hour_number("observed_at", period).alias("number")
    )
    expected_hours = F.sequence(F.lit(0), F.lit(period.hours))
    return (
        union_by_name(observed_hours, all_series.select("series"))
        .groupBy("series")
        # The collected set is bounded at period.hours + 1 elements.
        .agg(F.array_except(expected_hours, F.collect_set("number")).alias("missing"))
        .selectExpr("series", "explode(missing) AS stamp")
        .selectExpr(
            "series",
            "stack(2, 'instantaneous', stamp, 'precipitation', stamp - 1) AS (kind, number)",
        )
        .filter(F.col("number").between(0, period.hours - 1))
        .select(
            "series", "kind", hour_start(F.col("number"), period).alias("pickup_hour")
        )
    )


def find_outages(observations: DataFrame) -> DataFrame:
    """Find every range of missing hours between consecutive observations in a series."""
    observed_hours = observations.select(*SERIES_HOUR_KEY).distinct()
    time_bucket = clock.time_block_index("observed_at", 30 * clock.DAY)
    hours_since_previous = (
        clock.seconds_between("previous.observed_at", "observed_at") / clock.HOUR
    )
    return (
        with_previous(
            observed_hours, ["series"], ["observed_at"], time_bucket, ["observed_at"]
        )
        .filter(hours_since_previous > 1)
        .select(
            "series",
            clock.add_seconds("previous.observed_at", clock.HOUR).alias(
                "first_missing"
            ),
            clock.add_seconds("observed_at", -clock.HOUR).alias("last_missing"),
            (F.floor(hours_since_previous) - 1).alias("missing_hours"),
        )
    )
