"""Medallion pipeline: raw deliveries (bronze), current trips (silver) and daily weather metrics (gold)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainfare.fleet.events import first_deliveries
from rainfare.fleet.trips import (
    RECORD_COLUMNS,
    enrich_city_trips,
    is_trip_record,
    get_latest_records,
    filter_valid_cities,
)
from rainfare.functions import clock
from rainfare.functions.clock import LocalClock
from rainfare.operators.columns import pack_tables, unpack_table
from rainfare.operators.gates import require_no_rows, require_same_rows
from rainfare.operators.rules import accepted
from rainfare.plans.current_trips import CurrentTrips
from rainfare.session import run_concurrently
from rainfare.sinks.datasets import Dataset
from rainfare.sinks.tables import (
    BatchTable,
    DailyLog,
    KeyedTable,
    collect_distinct_days,
)
from rainfare.sinks.workspace import cached, materialize, drop_materialized
from rainfare.streaming.ledger import ReprocessingScope

GOLD_GROUP_COLUMNS = ["city", "local_date", "weather_category"]

_MEAN_SOURCE_COLUMNS = {
    "average_total_amount": "total_amount",
    "average_trip_distance": "trip_distance",
}

# Relative tolerance: floating-point means vary slightly with summation order.
_MEAN_TOLERANCE = 1e-9


class FleetLakehouse(CurrentTrips):
    """Incrementally update the bronze, silver and gold layers as deliveries and weather arrive, in any order.

    Weather is timestamped at the end of the hour, so trips are written immediately with the available weather and
    re-enriched when an observation for their hour arrives. Weather is a second stream, read from the directory
    ``weather_inbox``. Each start appends any new ``city_weather`` rows to it, and an external feed may also add files.

    Silver and weather are partitioned by local date. Each batch recomputes the gold rows for the affected dates, so a
    correction replaces the trip's earlier contribution and rounding errors do not accumulate as with running sums.
    """

    static_tables = ("cities", "city_weather")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        cities: DataFrame,
        city_weather: DataFrame,
    ) -> None:
        super().__init__(spark, output_dir)
        self._time_zones = filter_valid_cities(cities).select("city", "time_zone")
        self._city_weather = city_weather
        self.weather_inbox = Dataset(spark, output_dir, "weather_inbox")
        self.weather = DailyLog(spark, output_dir, "weather_by_date")
        self.bronze = BatchTable(spark, output_dir, "bronze_events")
        self.silver = self.table
        self.gold = KeyedTable(
            spark, output_dir, "gold_weather_metrics", ["day", *GOLD_GROUP_COLUMNS]
        )

    def receive_weather(self, observations: DataFrame) -> None:
        """Append ``city_weather`` rows to the weather inbox, skipping those already present."""
        if self.weather_inbox.exists():
            observations = observations.subtract(
                self.weather_inbox.read().select(observations.columns)
            )
            if observations.isEmpty():
                return
        self.weather_inbox.append(observations)

    def start(
        self, inbox: str, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        self.receive_weather(self._city_weather)
        return super().start(inbox, every, files_per_batch)

    def dated(self, records: DataFrame) -> DataFrame:
        """Add the pickup's ``local_date`` and use it as the ``day`` partition, unless the city is unknown."""
        with_time_zone = super().dated(records).join(self._time_zones, "city", "left")
        local_date = LocalClock(F.col("time_zone")).date("pickup_time")
        return with_time_zone.withColumns(
            {"local_date": local_date, "day": F.coalesce(local_date, "day")}
        ).drop("time_zone")

    def transform(self, stream: DataFrame) -> DataFrame:
        affected_hours = F.explode(
            F.array("observed_at", clock.add_seconds("observed_at", -clock.HOUR))
        )
        weather = (
            self.arriving("city_weather", self.weather_inbox.path)
            .join(self._time_zones, "city")
            .withColumn("pickup_hour", affected_hours)
            .withColumn("day", LocalClock(F.col("time_zone")).date("pickup_hour"))
        )
        return pack_tables(
            delivery=stream,
            entry=super().transform(stream),
            weather=weather.drop("time_zone"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), self.ledger.revising(
            unpack_table(batch_df, "entry"), batch_id
        ) as scope:
            weather = unpack_table(batch_df, "weather")
            run_concurrently(
                self.spark,
                lambda: self.bronze.write(unpack_table(batch_df, "delivery"), batch_id),
                lambda: self.weather.append(weather, batch_id),
            )
            self._store_trips(scope, weather, batch_id)

    def rebuild(self) -> tuple[DataFrame, DataFrame]:
        """Return silver and gold, fully recomputed from bronze and the weather inbox."""
        trips = get_latest_records(
            first_deliveries(self.bronze.read(), RECORD_COLUMNS, is_trip_record()),
            self.limits,
        )
        silver = materialize(
            enrich_city_trips(
                self.dated(trips), self._time_zones, self.weather_inbox.read()
            )
        )
        return silver, _aggregate_metrics(silver, GOLD_GROUP_COLUMNS)

    def verify_against_bronze(self) -> None:
        """Raise ``GateError`` if the stored silver rows, or gold counts and means, differ from a full rebuild."""
        silver, gold = self.rebuild()
        mean_checks = [
            f"max({name}) - min({name}) <= {_MEAN_TOLERANCE} * max({name})"
            for name in _MEAN_SOURCE_COLUMNS
        ]
        metrics_match = F.expr(
            " AND ".join(
                ["count(*) = 2", "min(trip_count) = max(trip_count)", *mean_checks]
            )
        )
        mismatches = (
            gold.union(self.result())
            .groupBy(GOLD_GROUP_COLUMNS)
            .agg(metrics_match.alias("agrees"))
            .filter("NOT agrees")
        )
        run_concurrently(
            self.spark,
            lambda: require_same_rows(silver, self.silver.read(), "the silver table"),
            lambda: require_no_rows(
                mismatches.drop("agrees"),
                "rows_differ",
                "gold groups differ from a rebuild",
            ),
        )
        drop_materialized(silver)

    def result(self) -> DataFrame:
        """Return the gold metrics: valid trip counts and means per city, local date and weather category.

        Unknown cities have a null local date, so their daily partitions are rolled up here.
        """
        weighted_means = [
            F.expr(f"sum({name} * trip_count) / sum(trip_count) AS {name}")
            for name in _MEAN_SOURCE_COLUMNS
        ]
        return (
            self.gold.read()
            .groupBy(GOLD_GROUP_COLUMNS)
            .agg(F.sum("trip_count").alias("trip_count"), *weighted_means)
        )

    def _store_trips(
        self, scope: ReprocessingScope, new_weather: DataFrame, batch_id: int
    ) -> None:
        superseded_keys = materialize(scope.filed.select(self.silver.keys).distinct())
        days = collect_distinct_days(
            superseded_keys.select("day").union(new_weather.select("day"))
        )
        trips = self.dated(get_latest_records(scope.trip_events, self.limits))
        stale_gold_keys = None
        if self.silver.exists():
            existing_trips = self.silver.read(days, before=batch_id)
            to_reenrich = existing_trips.join(
                new_weather, ["city", "pickup_hour"], "left_semi"
            )
            trips = trips.union(
                to_reenrich.join(superseded_keys, self.silver.keys, "left_anti").select(
                    trips.columns
                )
            )
            stale_gold_keys = existing_trips.select(self.gold.keys).distinct()
        self.silver.upsert(
            enrich_city_trips(trips, self._time_zones, self.weather.read(days)),
            batch_id,
            superseded_keys,
        )
        self.gold.upsert(
            _aggregate_metrics(self.silver.read(days), self.gold.keys),
            batch_id,
            removing=stale_gold_keys,
        )
        drop_materialized(superseded_keys)


def _aggregate_metrics(silver: DataFrame, group_columns: list[str]) -> DataFrame:
    means = [
        F.mean(column).alias(name) for name, column in _MEAN_SOURCE_COLUMNS.items()
    ]
    return (
        accepted(silver)
        .groupBy(group_columns)
        .agg(F.count("*").alias("trip_count"), *means)
    )
