"""Sessionization of vehicle events into shifts, split on inactivity gaps longer than 30 minutes.

Events are bucketed into *slots* the length of the maximum gap, so a vehicle's events in one slot always belong to
the same shift. Shifts are built by merging the slots' time spans, with at most 48 per vehicle per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.fleet.events import has_event_type
from rainfare.functions import clock
from rainfare.operators.columns import union_by_name

MAX_GAP_SECONDS = 30 * clock.MINUTE
SHIFT_KEYS = ["vehicle_id", "shift_start", "shift_end"]
MARKER_KEYS = ["vehicle_id", "is_trip", "id"]

_COUNT_CONDITIONS = {"event_count": "NOT is_trip", "completed_trips": "is_trip"}


def extract_shift_activity(deliveries: DataFrame) -> DataFrame:
    """Select the deliveries that indicate vehicle activity and assign each to a time slot."""
    return deliveries.filter(
        has_event_type("position", "trip_started", "trip_completed")
    ).select(
        "vehicle_id",
        clock.time_block_index("event_time", MAX_GAP_SECONDS).alias("slot"),
        "event_time",
        "event_id",
        F.when(has_event_type("trip_completed"), F.col("trip_id")).alias(
            "completed_trip"
        ),
    )


def extract_count_markers(activity: DataFrame) -> DataFrame:
    """Unpivot activity into count markers: the ``id`` and slot of each event and each completed trip (``is_trip``)."""
    unpivot_expr = "stack(2, false, event_id, true, completed_trip) AS (is_trip, id)"
    return activity.selectExpr("vehicle_id", "slot", unpivot_expr).filter(
        "id IS NOT NULL"
    )


def build_slot_spans(activity: DataFrame, new_markers: DataFrame) -> DataFrame:
    """Aggregate activity into one partial shift per vehicle and slot, with its new marker counts and UTC date."""
    spans = (
        union_by_name(activity, new_markers)
        .groupBy("vehicle_id", "slot")
        .agg(
            F.min("event_time").alias("shift_start"),
            F.max("event_time").alias("shift_end"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            ),
        )
    )
    return spans.drop("slot").withColumn("day", clock.utc_date("shift_start"))


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``MAX_GAP_SECONDS`` apart, and sum their counts."""
    window = Window.partitionBy(keys).orderBy("shift_start", "shift_end")
    previous_max_end = F.max("shift_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_shift = (
        clock.seconds_between(previous_max_end, "shift_start") <= MAX_GAP_SECONDS
    )
    return (
        spans.withColumn(
            "opening", F.when(is_same_shift, None).otherwise(F.col("shift_start"))
        )
        .withColumn("shift_start", F.max("opening").over(window))
        .groupBy(*keys, "shift_start")
        .agg(
            F.max("shift_end").alias("shift_end"),
            *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS),
        )
    )


def correct_double_counts(
    shifts: DataFrame, multi_slot_markers: DataFrame
) -> DataFrame:
    """Subtract duplicate counts for the few markers that appear in multiple ``slots`` of the same shift."""
    slots = F.sequence(
        *(
            clock.time_block_index(bound, MAX_GAP_SECONDS)
            for bound in ("shift_start", "shift_end")
        )
    )
    corrections = (
        shifts.withColumn("slot", F.explode(slots))
        .join(
            multi_slot_markers.withColumn("slot", F.explode("slots")),
            ["vehicle_id", "slot"],
        )
        .groupBy(*SHIFT_KEYS, "is_trip", "id")
        .agg(
            *(
                F.expr(f"IF({condition}, 1 - count(*), 0) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
    )
    return (
        union_by_name(shifts, corrections)
        .groupBy(SHIFT_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_CONDITIONS))
    )
