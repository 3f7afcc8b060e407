"""Streaming jobs that turn fleet events into trip fraud decisions and vehicle positioning commands."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.fleet import fraud, positioning
from rainfare.fleet.fraud import CARD_WINDOW_KEYS, DEFAULT_FRAUD_POLICY, FraudPolicy
from rainfare.fleet.positioning import DEFAULT_POSITIONING_POLICY, PositioningPolicy
from rainfare.functions import clock
from rainfare.operators.columns import union_by_name
from rainfare.operators.keyed import semi_join_null_safe
from rainfare.session import run_concurrently
from rainfare.sinks.tables import (
    BatchTable,
    DailyLog,
    KeyedTable,
    collect_distinct_days,
)
from rainfare.sinks.workspace import materialize, drop_materialized
from rainfare.streaming.job import StreamJob
from rainfare.streaming.ledger import TripLedger


class FraudDecisions(StreamJob):
    """Classify each trip as pass, hold or review when its record arrives, and update the decision on new evidence.

    Each batch re-evaluates the affected trips using the first delivery of each of their events. A burst of payments
    on one card can also affect trips with no new events, so card holds are stored separately and override the trip
    decisions. Both steps read only the days of the affected trips and payments, plus the adjacent days.
    """

    static_tables = ("cities",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        cities: DataFrame,
        policy: FraudPolicy = DEFAULT_FRAUD_POLICY,
    ) -> None:
        super().__init__(spark, output_dir)
        self.ledger = TripLedger(
            spark, output_dir, fraud.EVIDENCE_COLUMNS, margin_days=1
        )
        self.decisions = KeyedTable(spark, output_dir, "trip_decisions", ["trip_id"])
        self.card_holds = KeyedTable(
            spark, output_dir, "card_holds", [*CARD_WINDOW_KEYS, "trip_id"]
        )
        self._cities, self._policy = cities, policy

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.ledger.track(
            stream.withColumn(
                "day", F.when(fraud.is_evidence(), clock.utc_date("event_time"))
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.ledger.revising(batch_df, batch_id) as revision:
            evidence = fraud.build_trip_evidence(
                revision.trip_events, self._policy.limits
            )
            decisions = fraud.evaluate_fraud_signals(
                evidence, self._cities, self._policy
            )
            windows = (
                fraud.assign_card_windows(revision.copies)
                .select(self.card_holds.keys)
                .distinct()
            )
            payments = semi_join_null_safe(
                fraud.assign_card_windows(revision.events), windows, CARD_WINDOW_KEYS
            )
            run_concurrently(
                self.spark,
                lambda: self.decisions.upsert(
                    decisions,
                    batch_id,
                    removing=revision.copies.select("trip_id").distinct(),
                ),
                lambda: self.card_holds.upsert(
                    fraud.find_card_burst_trips(payments, self._policy),
                    batch_id,
                    removing=windows,
                ),
            )

    def result(self) -> DataFrame:
        """Return the current decision and supporting fraud signals for each trip."""
        return fraud.with_card_holds(self.decisions.read(), self.card_holds.read())


class VehiclePositioning(StreamJob):
    """Append a city's positioning commands for each tick once that city's ingestion time has passed it.

    A tick stays open for the policy's allowed delay. Signals that arrive after that are too stale to act on and are
    written to ``late_signals``; late pickups still count towards later demand. Planning reads only the last few days
    of signals. A replay keeps a tick open while any unread file has signals for it, and plans all open ticks at the end.
    """

    static_tables = ("taxi_zones", "city_weather", "vehicle_commands")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        taxi_zones: DataFrame,
        city_weather: DataFrame,
        vehicle_commands: DataFrame,
        policy: PositioningPolicy = DEFAULT_POSITIONING_POLICY,
    ) -> None:
        super().__init__(spark, output_dir)
        self.signals = DailyLog(spark, output_dir, "signals")
        self.late_signals = BatchTable(spark, output_dir, "late_signals")
        self.progress = BatchTable(spark, output_dir, "city_progress")
        self.commands = BatchTable(spark, output_dir, "commands")
        self._zone_cities = taxi_zones.selectExpr("zone_id", "city AS zone_city")
        self._context = (taxi_zones, city_weather, vehicle_commands)
        self._policy = policy
        self._unread: DataFrame | None = None

    def arrival_position(self) -> Column:
        return F.unix_micros("ingested_at")

    def transform(self, stream: DataFrame) -> DataFrame:
        signals = positioning.extract_positioning_signals(
            stream, self._policy, "_metadata.file_path"
        )
        day = clock.utc_date(F.timestamp_seconds("tick"))
        return signals.join(self._zone_cities, "zone_id", "left").withColumn("day", day)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        signals = materialize(batch_df)
        self.signals.append(signals.drop("file_path"), batch_id)
        cutoff = F.col("heard_until") - self._policy.allowed_delay_seconds
        updates = signals.selectExpr(
            "zone_city",
            "tick AS first_tick",
            "unix_seconds(ingested_at) AS heard_until",
        )
        if (unread := self._unread) is not None:
            self._unread = materialize(
                unread.join(
                    signals.select("file_path").distinct(), "file_path", "left_anti"
                )
            )
            drop_materialized(unread)
            updates = union_by_name(updates, self._unread)
        progress = self._plan(updates, cutoff, batch_id)
        late_signals = signals.join(progress, "zone_city").filter(
            "tick <= planned_before"
        )
        self.late_signals.write(late_signals.select(signals.columns), batch_id)
        drop_materialized(signals)

    def replay_inbox(self, inbox: str, batches: int) -> None:
        by_file_and_city = self.transform(self.read_files(inbox)).groupBy(
            "file_path", "zone_city"
        )
        self._unread = materialize(
            by_file_and_city.agg(F.min("tick").alias("unread_tick"))
        )
        try:
            super().replay_inbox(inbox, batches)
        finally:
            self._unread = None
        self.finish()

    def finish(self) -> None:
        """Plan the ticks still open at the end of a bounded input. They are planned again if the job resumes."""
        batch_id = self.late_signals.next_batch()
        empty_updates = self.progress.read(
            self.progress.batches(before=batch_id)[-1:]
        ).limit(0)
        self._plan(
            empty_updates, F.col("heard_until") + self._policy.tick_seconds, batch_id
        )

    def result(self) -> DataFrame:
        """Return all commands issued so far, each with its ID, target zone and expiry time."""
        return self.commands.read()

    def _plan(self, updates: DataFrame, cutoff: Column, batch_id: int) -> DataFrame:
        """Plan each city's ticks up to ``cutoff`` (epoch seconds) and return the per-city progress.

        Progress holds the city's ``first_tick``, its latest ingestion time, and how far it was planned before and
        after this batch. Planning stops before the city's earliest ``unread_tick`` in ``updates``.
        """
        previous = [self.progress.read([batch_id - 1])] if batch_id else []
        schema_stub = self.spark.range(0).selectExpr(
            "id AS planned_until", "id AS unread_tick"
        )
        cities = (
            union_by_name(updates, schema_stub, *previous)
            .filter("zone_city IS NOT NULL")
            .groupBy("zone_city")
            .agg(
                *(F.min(name).alias(name) for name in ("first_tick", "unread_tick")),
                F.max("heard_until").alias("heard_until"),
                F.max("planned_until").alias("planned_before"),
            )
        )
        planned_until = F.greatest(
            "planned_before", F.least(cutoff, F.col("unread_tick") - 1)
        )
        self.progress.write(
            cities.withColumn("planned_until", planned_until).drop("unread_tick"),
            batch_id,
        )
        progress = self.progress.read([batch_id])

        ranges = progress.selectExpr(
            "zone_city",
            "greatest(planned_before + 1, first_tick) AS since",
            "planned_until",
        )
        first_day, last_day = (
            clock.utc_date(F.timestamp_seconds(name))
            for name in ("since", "planned_until")
        )
        days = F.explode(
            F.sequence(first_day - self._policy.history_days - 1, last_day)
        ).alias("day")
        history = self.signals.read(
            collect_distinct_days(ranges.filter("since <= planned_until").select(days))
        )
        ticks = history.select("zone_city", "tick").distinct().join(ranges, "zone_city")
        ticks = ticks.filter("tick BETWEEN since AND planned_until")
        current_signals = history.join(ticks, "tick", "left_semi")
        plan_keys = ticks.selectExpr(
            "zone_city AS city", "timestamp_seconds(tick) AS issued_at"
        )
        commands = positioning.plan_commands(
            current_signals, history, *self._context, self._policy
        )
        self.commands.write(
            commands.join(plan_keys, plan_keys.columns, "left_semi").select(
                commands.columns
            ),
            batch_id,
        )
        return progress
