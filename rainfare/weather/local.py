"""Match each pickup zone to its nearest weather series instead of using a single citywide estimate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.operators.nearest import find_nearest_site
from rainfare.policy import DEFAULT_PERIOD, Period
from rainfare.sinks.workspace import materialize
from rainfare.sources.weather_exports import extract_export_metadata, parse_exports
from rainfare.weather.enrichment import (
    join_weather,
    weather_by_pickup_hour,
    with_pickup_hour,
)
from rainfare.weather.gates import PASS, evaluate_gates
from rainfare.weather.validation import accepted_weather


def find_usable_series(
    exports: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the series that pass all quality gates, each with the coordinates of its first file by name."""
    coordinates = (
        F.min_by(name, "file_name").alias(name) for name in ("latitude", "longitude")
    )
    series_locations = (
        extract_export_metadata(exports).groupBy("series").agg(*coordinates)
    )
    return series_locations.join(
        evaluate_gates(exports, period).filter(F.col("verdict") == PASS),
        "series",
        "left_semi",
    )


def summarize_by_nearest_series(
    trips: DataFrame,
    zones: DataFrame,
    exports: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return the count and mean amount of accepted trips by pickup zone and the nearest series' weather category.

    Trips are pre-aggregated by zone and hour before any join, and only the selected series are parsed again.
    Zones without coordinates are not matched to a series.
    """
    pickup_zones = zones.withColumnRenamed("zone_id", "pu_location_id")
    candidates = materialize(find_usable_series(exports, period))
    nearest_series = materialize(
        find_nearest_site(pickup_zones, "pu_location_id", candidates, "series")
    )
    observations = accepted_weather(
        parse_exports(exports.join(nearest_series, "series", "left_semi")), period
    )

    zone_hour_totals = (
        with_pickup_hour(trips, period)
        .groupBy("pu_location_id", "pickup_hour")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("amount"))
        .join(nearest_series, "pu_location_id", "left")
    )
    return (
        join_weather(
            zone_hour_totals,
            weather_by_pickup_hour(observations, ["series"]),
            ["series"],
        )
        .groupBy("pu_location_id", "weather_category", "series")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.expr("sum(amount) / sum(trips) AS average_total_amount"),
        )
    )
