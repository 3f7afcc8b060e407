"""Forecast hourly pickups per zone as a product of calendar, weather and zone factors.

Each factor is the ratio of observed to predicted training pickups in its group. A pseudo-count is
added to the numerator and denominator, which shrinks the factor towards 1 for sparse groups; this is the
posterior mean of a Poisson rate under a gamma prior. Trips are aggregated once, and all later steps run at
zone-hour grain.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.demand.weather_effects import count_trips_by_zone_hour
from rainfare.policy import DEFAULT_PERIOD, Period
from rainfare.sinks.workspace import materialize
from rainfare.weather.calendar import build_hourly_lookup, hour_start

Factors = Sequence[tuple[Sequence[str], float]]

# Grouping keys and prior pseudo-count for each factor, in fitting order.
CITY_FACTORS: Factors = (
    (["hour_of_day"], 1),
    (["hour_of_day", "weekend"], 20),
    (["weekday"], 100),
    (["weather_category"], 100),
    (["hour_of_day", "weekend"], 100),
)
ZONE_FACTORS: Factors = (
    (["pu_location_id"], 0.1),
    (["pu_location_id", "part_of_day"], 10),
    (["pu_location_id", "hour_of_day"], 30),
    (["pu_location_id", "weekend", "part_of_day"], 60),
    (["pu_location_id", "weather_category"], 100),
)


def forecast_zone_demand(
    trips: DataFrame,
    calendar: DataFrame,
    train_until: datetime,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return actual and predicted hourly pickups from ``train_until`` onwards for each zone seen in training."""
    counts = materialize(count_trips_by_zone_hour(trips, period))
    is_training = F.col("pickup_hour") < train_until
    city_counts = counts.groupBy("pickup_hour").agg(F.sum("trips").alias("trips"))
    city_hours = calendar.join(city_counts, "pickup_hour", "left").withColumns(
        {
            "training": is_training,
            "weekend": F.col("weekday") > 5,
            "part_of_day": F.floor(F.col("hour_of_day") / 4),
            "predicted": F.lit(1.0),
        }
    )
    city_forecast = build_hourly_lookup(
        _apply_factors(city_hours, CITY_FACTORS).drop("trips"), period
    )

    zone_hours = (
        counts.filter(is_training)
        .select("pu_location_id")
        .distinct()
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(period.hours - 1))))
        .select(
            "pu_location_id", hour_start(F.col("number"), period).alias("pickup_hour")
        )
        .join(city_forecast, "pickup_hour")
        .join(counts, ["pu_location_id", "pickup_hour"], "left")
    )
    return (
        _apply_factors(zone_hours, ZONE_FACTORS)
        .filter("NOT training")
        .fillna(0, ["trips"])
        .selectExpr(
            "pu_location_id",
            "pickup_hour",
            "trips AS actual_trips",
            "predicted AS predicted_trips",
        )
    )


def _apply_factors(hourly_df: DataFrame, factors: Factors) -> DataFrame:
    for keys, prior in factors:
        observed, predicted = (
            F.sum(F.expr(f"IF(training, coalesce({name}, 0), 0)")).over(
                Window.partitionBy(*keys)
            )
            + prior
            for name in ("trips", "predicted")
        )
        hourly_df = hourly_df.withColumn(
            "predicted", F.col("predicted") * observed / predicted
        )
    return hourly_df
