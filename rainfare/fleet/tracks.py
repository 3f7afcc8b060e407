"""Movement between consecutive GPS fixes of a vehicle or trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.fleet.events import EVENT_ORDER, first_deliveries, with_event_blocks
from rainfare.fleet.trips import RECORD_COLUMNS, is_trip_record, get_latest_records
from rainfare.functions import clock
from rainfare.functions.geo import great_circle_miles, is_valid_fix
from rainfare.operators.columns import union_by_name
from rainfare.operators.keyed import join_skewed
from rainfare.operators.rules import accepted
from rainfare.operators.sequences import with_previous
from rainfare.policy import DEFAULT_LIMITS, Limits

FIX_COLUMNS = ("event_time", "latitude", "longitude")

# Shorter moves may be GPS noise, regardless of their implied speed.
POSITION_NOISE_MILES = 0.5

# Tolerance for floating-point error when comparing distances.
_DISTANCE_TOLERANCE_MILES = 1e-6


def compute_legs(fixes: DataFrame, key: str) -> DataFrame:
    """Add the ``previous`` fix for the same key, and the ``miles`` and ``elapsed_seconds`` since that fix.

    ``fixes`` must have the ``block`` column added by ``with_event_blocks``.
    """
    return with_previous(
        fixes, [key], EVENT_ORDER, F.col("block"), ["event_id", *FIX_COLUMNS]
    ).withColumns(
        {
            "miles": great_circle_miles(
                "previous.latitude", "previous.longitude", "latitude", "longitude"
            ),
            "elapsed_seconds": clock.seconds_between(
                "previous.event_time", "event_time"
            ),
        }
    )


def exceeds_max_speed(
    miles_col: str, seconds_col: str, limits: Limits = DEFAULT_LIMITS
) -> Column:
    """Check whether a move exceeds the maximum trip speed. Avoids division because the elapsed time may be 0."""
    too_fast = F.col(miles_col) * clock.HOUR > float(limits.max_speed_mph) * F.col(
        seconds_col
    )
    return (F.col(miles_col) > POSITION_NOISE_MILES) & too_fast


def find_impossible_moves(
    deliveries: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return fixes whose implied speed from the vehicle's previous fix exceeds the maximum."""
    fixes = first_deliveries(deliveries, ["vehicle_id", *FIX_COLUMNS], is_valid_fix())
    return (
        compute_legs(with_event_blocks(fixes, "vehicle_id", deliveries), "vehicle_id")
        .filter(exceeds_max_speed("miles", "elapsed_seconds", limits))
        .withColumn("previous_event_id", F.col("previous.event_id"))
        .select(
            "event_id",
            "vehicle_id",
            "event_time",
            "previous_event_id",
            "miles",
            "elapsed_seconds",
        )
    )


def summarize_trusted_tracks(
    events: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each trip's ``jumps`` flag, and its ``track_miles`` and ``track_seconds`` excluding outlier fixes.

    For each impossible move, the endpoint further from the centroid of the trip's fixes is treated as an outlier.
    It is excluded from the track so that it does not inflate the distance driven.
    """
    fixes = with_event_blocks(_select_trip_fixes(events), "trip_id")
    is_jump = exceeds_max_speed("miles", "elapsed_seconds", limits)
    centroids = fixes.groupBy("trip_id").agg(
        F.mean("latitude").alias("north"), F.mean("longitude").alias("east")
    )
    start_dist, end_dist = (
        great_circle_miles("north", "east", f"{p}latitude", f"{p}longitude")
        for p in ("previous.", "")
    )
    outlier_id = F.when(
        start_dist > end_dist + _DISTANCE_TOLERANCE_MILES, F.col("previous.event_id")
    ).otherwise(F.col("event_id"))
    jumps = compute_legs(fixes, "trip_id").filter(is_jump)
    outliers = join_skewed(jumps, centroids, ["trip_id"]).select(
        "trip_id", outlier_id.alias("event_id")
    )
    valid_legs = compute_legs(
        fixes.join(outliers, ["trip_id", "event_id"], "left_anti"), "trip_id"
    ).filter(~is_jump)
    return (
        union_by_name(
            valid_legs.select("trip_id", "miles", "elapsed_seconds"), outliers
        )
        .groupBy("trip_id")
        .agg(
            (F.count("event_id") > 0).alias("jumps"),
            F.sum("miles").alias("track_miles"),
            F.sum("elapsed_seconds").alias("track_seconds"),
        )
    )


def meter_versus_track(
    deliveries: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each valid trip's metered distance, its GPS track length and the ratio of the two."""
    events = first_deliveries(
        deliveries, [*RECORD_COLUMNS, *FIX_COLUMNS], is_trip_record() | _is_trip_fix()
    )
    tracks = (
        compute_legs(
            with_event_blocks(
                _select_trip_fixes(events), "trip_id", _select_trip_fixes(deliveries)
            ),
            "trip_id",
        )
        .groupBy("trip_id")
        .agg(F.count("*").alias("fix_count"), F.sum("miles").alias("track_miles"))
    )
    return (
        accepted(get_latest_records(events, limits))
        .join(tracks, "trip_id", "left")
        .fillna(0, ["fix_count"])
        .withColumn("meter_ratio", F.try_divide("trip_distance", "track_miles"))
        .select(
            "trip_id",
            "vehicle_id",
            "trip_distance",
            "fix_count",
            "track_miles",
            "meter_ratio",
        )
    )


def _is_trip_fix() -> Column:
    return is_valid_fix() & F.isnotnull("trip_id")


def _select_trip_fixes(events: DataFrame) -> DataFrame:
    return events.filter(_is_trip_fix()).select("trip_id", "event_id", *FIX_COLUMNS)
