"""Normalize trip timestamps and validate each trip against the data quality rules.

Validation is a projection: it keeps every row and source column and needs no shuffle.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from rainfare.functions import clock
from rainfare.functions.numeric import finite
from rainfare.operators.columns import require_columns, union_by_name
from rainfare.operators.rules import Rule, filter_by_reason, filter_passing, tag
from rainfare.operators.times import with_instants
from rainfare.policy import DEFAULT_PERIOD, DEFAULT_POLICY, Limits, Period, TripPolicy

SOURCE_PICKUP = "tpep_pickup_datetime"
SOURCE_DROPOFF = "tpep_dropoff_datetime"
REQUIRED_COLUMNS = (
    SOURCE_PICKUP,
    SOURCE_DROPOFF,
    "passenger_count",
    "trip_distance",
    "total_amount",
)
RAW_TIME_COLUMNS = ("raw_pickup_datetime", "raw_dropoff_datetime")

OUT_OF_PERIOD = "pickup_outside_analysis_period"
INVALID_AMOUNT = "invalid_total_amount"

# Upper bound on any time zone's offset from UTC.
_MAX_UTC_OFFSET = timedelta(hours=18)


def normalize_times(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Add ``pickup_time`` and ``dropoff_time`` as UTC timestamps, and the source values as ``raw_*_datetime``.

    Sources may be timestamps, or NTZ timestamps or strings in the period's time zone. Invalid strings become null.
    """
    source_columns = {"pickup_time": SOURCE_PICKUP, "dropoff_time": SOURCE_DROPOFF}
    raw_columns = dict(
        zip(RAW_TIME_COLUMNS, map(F.col, source_columns.values()), strict=True)
    )
    return with_instants(trips, source_columns, period.clock.instant).withColumns(
        raw_columns
    )


def with_duration_and_speed(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_seconds`` and ``average_speed_mph``. Speed is null unless the duration is positive."""
    with_duration = trips.withColumn(
        "trip_duration_seconds", clock.seconds_between("pickup_time", "dropoff_time")
    )
    speed = F.expr(
        "IF(trip_duration_seconds > 0, trip_distance * 3600D / trip_duration_seconds, NULL)"
    )
    return with_duration.withColumn("average_speed_mph", speed)


def with_trip_metrics(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Add normalized timestamps, duration and speed to every trip. Raise if a required column is missing."""
    require_columns(trips, REQUIRED_COLUMNS, "the trip table")
    return with_duration_and_speed(normalize_times(trips, period))


def trip_rules(limits: Limits, period: Period | None = None) -> list[Rule]:
    """Return the data quality rules in reporting order, omitting the out-of-period rule if no period is given."""
    is_finite_distance = finite("trip_distance")
    return [
        Rule("invalid_pickup_timestamp", "pickup_time IS NULL"),
        Rule("invalid_dropoff_timestamp", "dropoff_time IS NULL"),
        *([Rule(OUT_OF_PERIOD, ~period.contains("pickup_time"))] if period else []),
        Rule("non_positive_duration", "trip_duration_seconds <= 0"),
        Rule(
            "excessive_duration",
            f"trip_duration_seconds > {float(limits.max_duration_hours)}D * 3600",
        ),
        Rule(
            "invalid_trip_distance", f"NOT {is_finite_distance} OR trip_distance <= 0"
        ),
        Rule(
            "excessive_distance",
            f"trip_distance > {float(limits.max_distance_miles)}D AND {is_finite_distance}",
        ),
        Rule(
            "excessive_speed",
            f"average_speed_mph > {float(limits.max_speed_mph)}D AND {is_finite_distance}",
        ),
        Rule(INVALID_AMOUNT, f"NOT {finite('total_amount')} OR total_amount < 0"),
        # Spark orders NaN above infinity, so NaN is rejected too. A null count passes.
        Rule(
            "invalid_passenger_count",
            "passenger_count < 0 OR passenger_count >= double('inf')",
        ),
    ]


def validate_trips(trips: DataFrame, policy: TripPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add normalized timestamps, duration, speed and a ``rejection_reasons`` array to every trip."""
    return tag(
        with_trip_metrics(trips, policy.period),
        trip_rules(policy.limits, policy.period),
    )


def accepted_trips(trips: DataFrame, policy: TripPolicy = DEFAULT_POLICY) -> DataFrame:
    """Return trips that pass ``validate_trips``, using predicate pushdown to skip other periods' row groups."""
    accepted = filter_passing(
        with_trip_metrics(trips, policy.period),
        trip_rules(policy.limits, policy.period),
    )
    in_widened_period = _build_pickup_pushdown_filter(
        trips, policy.period, margin=_MAX_UTC_OFFSET
    )
    return accepted if in_widened_period is None else accepted.filter(in_widened_period)


def out_of_period_trips(
    trips: DataFrame, policy: TripPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return validated trips picked up outside the period, skipping row groups that fall well within it."""
    out_of_period = filter_by_reason(validate_trips(trips, policy), OUT_OF_PERIOD)
    in_narrowed_period = _build_pickup_pushdown_filter(
        trips, policy.period, margin=-_MAX_UTC_OFFSET
    )
    return (
        out_of_period
        if in_narrowed_period is None
        else out_of_period.filter(~in_narrowed_period)
    )


def union_accepted_trips(
    sources: Mapping[str, DataFrame], policy: TripPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Union the accepted trips from multiple sources, recording each source's name in ``source_table``.

    Columns are matched by name, and missing columns are filled with null. The source time columns are dropped
    in favour of the normalized timestamps because their types differ between sources.
    """
    accepted_dfs = []
    for name, trips in sources.items():
        require_columns(trips, REQUIRED_COLUMNS, name)
        accepted = accepted_trips(trips, policy).drop(
            SOURCE_PICKUP, SOURCE_DROPOFF, *RAW_TIME_COLUMNS
        )
        accepted_dfs.append(accepted.withColumn("source_table", F.lit(name)))
    return union_by_name(*accepted_dfs)


def _build_pickup_pushdown_filter(
    trips: DataFrame, period: Period, margin: timedelta
) -> Column | None:
    """Build a source pickup predicate that, unlike the rules, pushes down to Parquet. Return None for strings."""
    data_type = trips.schema[SOURCE_PICKUP].dataType
    if not isinstance(data_type, TimestampNTZType | TimestampType):
        return None
    start, end = (
        F.lit(bound.isoformat()).cast(data_type.simpleString())
        for bound in (period.start, period.end)
    )
    return F.col(SOURCE_PICKUP).between(start - margin, end + margin)
