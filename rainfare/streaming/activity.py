"""Streaming views of demand and supply by event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.fleet import shifts
from rainfare.fleet.events import has_event_type
from rainfare.functions import clock
from rainfare.functions.geo import is_valid_fix
from rainfare.operators.columns import pack_tables, unpack_table
from rainfare.operators.keyed import top_row_per_key, prefer_lowest
from rainfare.sinks.tables import DailyTable, KeyedTable, collect_distinct_days
from rainfare.sinks.workspace import cached
from rainfare.streaming.job import StreamJob

LATE_AFTER_SECONDS = 10 * clock.MINUTE


class HourlyDemand(StreamJob):
    """Count the trips started per city and UTC hour, updating the counts as more events arrive."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.hours = KeyedTable(
            spark, output_dir, "hourly_demand", ["city", "hour_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # A trip is late if none of its deliveries arrived on time. Each trip counts once in the total and at most
        # once as on time, so the difference is correct regardless of arrival order.
        is_on_time = F.col("ingested_at") <= clock.add_seconds(
            "hour_start", clock.HOUR + LATE_AFTER_SECONDS
        )
        total_count = F.expr("count_if(mark = 'seen')")
        on_time_count = F.expr("count_if(mark = 'punctual')")
        return (
            stream.filter(has_event_type("trip_started") & F.isnotnull("trip_id"))
            .withColumn("hour_start", clock.floor_utc("event_time", clock.HOUR))
            .withColumn(
                "mark",
                F.explode(
                    F.when(is_on_time, F.lit(["seen", "punctual"])).otherwise(
                        F.lit(["seen"])
                    )
                ),
            )
            .select(*self.hours.keys, "trip_id", "mark")
            .dropDuplicates()
            .groupBy(*self.hours.keys)
            .agg(
                total_count.alias("trip_count"),
                (total_count - on_time_count).alias("late_trips"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return counts per city and hour of all trips and of those first ingested over ten minutes after it ended."""
        return self.hours.read()


class VehicleState(StreamJob):
    """Track each vehicle's latest valid position. Late-arriving older positions are ignored."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.vehicles = KeyedTable(spark, output_dir, "vehicle_state", ["vehicle_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        # An event time after the ingestion time indicates clock skew, and would block subsequent valid updates.
        valid_events = stream.filter(
            has_event_type("position")
            & is_valid_fix()
            & F.expr("event_time <= ingested_at")
        )
        state_columns = ["city", "zone_id", "latitude", "longitude", "available"]
        positions = valid_events.select(
            "vehicle_id", "event_id", "event_time", *state_columns, "delivery_id"
        )
        latest = top_row_per_key(
            positions,
            self.vehicles.keys,
            ["event_time", "event_id", prefer_lowest("delivery_id")],
        )
        return latest.drop("delivery_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.vehicles.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the current state of each vehicle."""
        return self.vehicles.read()


class VehicleShifts(StreamJob):
    """Sessionize each vehicle's events into shifts. A late event is added to its shift and may merge two shifts.

    Spark's session windows require a watermark and do not support distinct counts. Instead, stateful deduplication
    counts each event and trip once per slot, which makes the counts additive. Each batch merges its spans with the
    stored shifts for the same vehicle and day, without rereading earlier events. At read time, shifts only need to be
    merged across midnight.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.shifts = DailyTable(
            spark, output_dir, "shifts", ["vehicle_id", "shift_start"]
        )
        self.spread_marks = KeyedTable(
            spark, output_dir, "spread_marks", shifts.MARKER_KEYS
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        activity = shifts.extract_shift_activity(stream)
        markers = shifts.extract_count_markers(activity)
        multi_slot = (
            markers.groupBy(shifts.MARKER_KEYS)
            .agg(F.collect_set("slot").alias("slots"))
            .filter("size(slots) > 1")
        )
        return pack_tables(
            activity=activity, new_mark=markers.dropDuplicates(), spread_mark=multi_slot
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        keys, existing = ["vehicle_id", "day"], None
        with cached(batch_df):
            self.spread_marks.upsert(unpack_table(batch_df, "spread_mark"), batch_id)
            spans = shifts.build_slot_spans(
                unpack_table(batch_df, "activity"), unpack_table(batch_df, "new_mark")
            )
            if self.shifts.exists():
                existing = self.shifts.read(
                    collect_distinct_days(spans), before=batch_id
                ).join(spans, keys, "left_semi")
                spans = spans.unionByName(existing)
            self.shifts.upsert(
                shifts.merge_spans(spans, keys), batch_id, removing=existing
            )

    def result(self) -> DataFrame:
        """Return all shifts, including open ones, with distinct counts of events and completed trips."""
        merged_shifts = shifts.merge_spans(self.shifts.read(), ["vehicle_id"])
        return shifts.correct_double_counts(merged_shifts, self.spread_marks.read())
