"""Named queries that fit a model on the earlier part of the month and apply it to the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rainfare.models import (
    chargeback_risk,
    demand_forecast,
    trip_duration,
    zone_profiles,
)
from rainfare.policy import Period, TripPolicy
from rainfare.sources.catalog import read_table
from rainfare.trips.validation import accepted_trips
from rainfare.weather.enrichment import accept_and_enrich, weather_calendar
from rainfare.weather.validation import get_accepted_city_weather

TRAINING_PERIOD = Period(end_date="2024-01-25")
HOLDOUT_PERIOD = Period(start_date="2024-01-25")
RISK_TRAINING_END = datetime(2024, 1, 22, tzinfo=UTC)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pickups per zone for the last week of the month from calendar and weather features."""
    trips = accepted_trips(read_table(spark, data_dir, "taxi_trips"))
    calendar = weather_calendar(
        get_accepted_city_weather(read_table(spark, data_dir, "city_weather"))
    )
    return demand_forecast.forecast_zone_demand(trips, calendar, TRAINING_PERIOD.end)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations for the last week of the month from distance, route, time and weather."""
    trips = read_table(spark, data_dir, "taxi_trips")
    weather = get_accepted_city_weather(read_table(spark, data_dir, "city_weather"))
    model = trip_duration.fit_duration_model(
        accept_and_enrich(trips, weather, TripPolicy(TRAINING_PERIOD))
    )
    return model.predict(
        accept_and_enrich(trips, weather, TripPolicy(HOLDOUT_PERIOD))
    ).select(
        "pickup_time",
        "pu_location_id",
        "do_location_id",
        "trip_distance",
        "trip_duration_seconds",
        "predicted_seconds",
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their 24-hour demand profile."""
    profiles = zone_profiles.build_demand_profiles(
        accepted_trips(read_table(spark, data_dir, "taxi_trips"))
    )
    return zone_profiles.cluster_profiles(profiles).drop("profile")


def chargeback_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score chargeback risk for card-paid trips from 22 January onwards, training on earlier trips."""
    return chargeback_risk.score_holdout_trips(
        read_table(spark, data_dir, "fleet_events"), RISK_TRAINING_END
    )
