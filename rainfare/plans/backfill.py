"""Enriched trips partitioned by pickup date, so that a date range can be backfilled with revised weather data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.numeric import sum_or_zero
from rainfare.policy import DEFAULT_POLICY, Period, TripPolicy
from rainfare.sinks.datasets import Dataset
from rainfare.sources.weather_exports import parse_exports
from rainfare.trips.validation import RAW_TIME_COLUMNS, accepted_trips
from rainfare.weather.calendar import build_hourly_lookup, period_hours
from rainfare.weather.enrichment import (
    accept_and_enrich,
    weather_by_pickup_hour,
    with_pickup_hour,
)
from rainfare.weather.series import resolve_conflicts
from rainfare.weather.validation import accepted_weather


class EnrichedTripTable:
    """Accepted trips with their weather and its ``series`` name, partitioned by local ``pickup_date``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.dataset = Dataset(
            spark, output_dir, "enriched_trips", partition_by=["pickup_date"]
        )

    def store(
        self, trips: DataFrame, exports: DataFrame, series: str, policy: TripPolicy
    ) -> None:
        """Overwrite only the date partitions in the policy's period, clearing any that have no trips.

        This is idempotent and serves both initial loads and backfills. Conflicts between overlapping downloads
        of the series are resolved, and gaps produce unknown weather instead of failing the job.
        """
        observations = _resolve_series(exports, series, policy.period)
        enriched = accept_and_enrich(trips, observations, policy, checked=True).drop(
            *RAW_TIME_COLUMNS
        )
        pickup_date = policy.period.clock.date("pickup_time")
        output_df = enriched.withColumns(
            {"series": F.lit(series), "pickup_date": pickup_date}
        )
        self.dataset.replace_partitions(output_df, covering=policy.period.dates)

    def daily_summary(self) -> DataFrame:
        """Return the trip count and average total amount by pickup date, weather category and series."""
        return (
            self.dataset.read()
            .groupBy("pickup_date", "weather_category", "series")
            .agg(
                F.count("*").alias("trip_count"),
                F.mean("total_amount").alias("average_total_amount"),
            )
        )


def compute_revision_impact(
    trips: DataFrame,
    exports: DataFrame,
    in_use: str,
    revised: str,
    policy: TripPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute, per date, how switching weather series would change the weather categories of accepted trips.

    A date is ``worth_backfilling`` if more trips would be reclassified or gain weather data than would lose it.
    """
    period = policy.period
    counts = (
        with_pickup_hour(accepted_trips(trips, policy), period)
        .groupBy("pickup_hour")
        .count()
    )
    hours = period_hours(trips.sparkSession, period).join(counts, "pickup_hour", "left")
    for suffix, series in (("before", in_use), ("after", revised)):
        hourly_weather = weather_by_pickup_hour(
            _resolve_series(exports, series, period)
        )
        wet_flags = hourly_weather.select(
            "pickup_hour", (F.col("precipitation") > 0).alias(f"wet_{suffix}")
        )
        hours = hours.join(
            build_hourly_lookup(wet_flags, period), "pickup_hour", "left"
        )

    def count_trips_where(condition: str) -> Column:
        return sum_or_zero(F.when(F.expr(condition), F.col("count")))

    daily = hours.groupBy(period.clock.date("pickup_hour").alias("pickup_date")).agg(
        sum_or_zero("count").alias("trip_count"),
        F.expr("count_if(wet_before IS DISTINCT FROM wet_after) AS changed_hours"),
        count_trips_where("wet_before != wet_after").alias("reclassified_trips"),
        count_trips_where("wet_before IS NULL AND wet_after IS NOT NULL").alias(
            "newly_known_trips"
        ),
        count_trips_where("wet_before IS NOT NULL AND wet_after IS NULL").alias(
            "newly_unknown_trips"
        ),
    )
    return daily.withColumn(
        "worth_backfilling",
        F.expr("reclassified_trips + newly_known_trips > newly_unknown_trips"),
    )


def _resolve_series(exports: DataFrame, series: str, period: Period) -> DataFrame:
    return resolve_conflicts(
        accepted_weather(
            parse_exports(exports.filter(F.col("series") == series)), period
        )
    )
