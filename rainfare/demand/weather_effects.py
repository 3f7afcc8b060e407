"""Compare demand in wet and dry hours, controlling for weekly seasonality.

Raw totals by weather are misleading because dry hours outnumber wet ones and demand varies over the week.
These comparisons use ``calendar``, the complete hourly table from ``weather.enrichment.weather_calendar``, so
that hours with no trips are included. Hours are compared only within a *time slot*: the same weekday and hour
of day. Trips are aggregated by hour before being joined to the calendar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions.numeric import sum_or_zero
from rainfare.policy import DEFAULT_PERIOD, Period
from rainfare.weather.enrichment import with_pickup_hour

TIME_SLOT_KEYS = ("weekday", "hour_of_day")

# Two regressors are treated as collinear when their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


def count_trips_by_zone_hour(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count ``trips`` by pickup zone and hour, omitting null zones and hours with no trips."""
    trips_with_zone = with_pickup_hour(
        trips.filter("pu_location_id IS NOT NULL"), period
    )
    return trips_with_zone.groupBy("pu_location_id", "pickup_hour").agg(
        F.count("*").alias("trips")
    )


def build_demand_calendar(
    trips: DataFrame, calendar: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Add hourly ``trip_count`` and ``total_amount`` to the calendar, filling hours with no trips with 0."""
    trips_by_hour = with_pickup_hour(trips, period).groupBy("pickup_hour")
    totals = trips_by_hour.agg(
        F.count("*").alias("trip_count"), F.sum("total_amount").alias("total_amount")
    )
    demand_cols = ["trip_count", "total_amount"]
    return (
        calendar.join(totals, "pickup_hour", "left")
        .fillna(0, demand_cols)
        .select(
            "pickup_hour",
            *TIME_SLOT_KEYS,
            *demand_cols,
            "temperature_2m",
            "precipitation",
            "weather_category",
        )
    )


def compute_wet_dry_rates(hourly_demand: DataFrame) -> DataFrame:
    """Compute trips per wet hour and per dry hour by time slot, from the output of ``build_demand_calendar``."""
    trips_by_category = {
        "wet": F.expr("IF(precipitation > 0, trip_count, NULL)"),
        "dry": F.expr("IF(precipitation <= 0, trip_count, NULL)"),
    }
    rates = hourly_demand.groupBy(*TIME_SLOT_KEYS).agg(
        *(
            F.count(trips).alias(f"{category}_hours")
            for category, trips in trips_by_category.items()
        ),
        *(
            F.mean(trips).alias(f"trips_per_{category}_hour")
            for category, trips in trips_by_category.items()
        ),
    )
    return rates.withColumn(
        "wet_to_dry_ratio", F.try_divide("trips_per_wet_hour", "trips_per_dry_hour")
    )


def compute_precipitation_lift(
    trips: DataFrame, calendar: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each zone's wet-hour pickups with the number expected from dry hours in the same time slots."""
    slot_window = Window.partitionBy(*TIME_SLOT_KEYS)
    is_wet = F.col("precipitation") > 0
    is_dry = F.col("precipitation") <= 0
    wet_per_dry = F.try_divide(
        F.count_if(is_wet).over(slot_window), F.count_if(is_dry).over(slot_window)
    )
    comparable_hours = calendar.withColumn("wet_per_dry", wet_per_dry).filter(
        "wet_per_dry > 0"
    )
    return (
        count_trips_by_zone_hour(trips, period)
        .join(comparable_hours, "pickup_hour", "left")
        .groupBy("pu_location_id")
        .agg(
            sum_or_zero(F.when(is_wet, F.col("trips"))).alias("wet_trips"),
            sum_or_zero(F.when(is_dry, F.expr("trips * wet_per_dry"))).alias(
                "expected_trips"
            ),
        )
        .withColumn("lift", F.try_divide("wet_trips", "expected_trips"))
    )


def estimate_weather_effects(
    trips: DataFrame, calendar: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Regress each zone's hourly pickups on a wet-hour indicator and temperature (OLS with time slot fixed effects).

    Demeaning both regressors within each slot absorbs the fixed effects (Frisch-Waugh-Lovell). All zones share
    the same hours and therefore the same 2x2 Gram matrix, so each coefficient is a weighted sum of the zone's
    counts, and hours with no trips contribute zero. Both effects are null unless both are identifiable.
    """
    slot_window = Window.partitionBy(*TIME_SLOT_KEYS)

    def demean(value: Column) -> Column:
        is_constant = F.min(value).over(slot_window) == F.max(value).over(slot_window)
        return F.when(is_constant, 0.0).otherwise(
            value - F.mean(value).over(slot_window)
        )

    regressors = calendar.dropna(subset=["temperature_2m", "precipitation"]).select(
        "pickup_hour",
        demean((F.col("precipitation") > 0).cast("double")).alias("wet"),
        demean(F.col("temperature_2m")).alias("warm"),
    )
    wet, temp = F.col("wet"), F.col("warm")
    hours_used, sum_wet_sq, sum_wet_temp, sum_temp_sq = regressors.agg(
        F.count("*"),
        sum_or_zero(wet * wet),
        sum_or_zero(wet * temp),
        sum_or_zero(temp * temp),
    ).first()
    determinant = sum_wet_sq * sum_temp_sq - sum_wet_temp * sum_wet_temp
    inv_det = F.lit(
        1 / determinant
        if determinant > _COLLINEARITY_TOLERANCE * sum_wet_sq * sum_temp_sq
        else None
    ).cast("double")

    sum_trips_wet = sum_or_zero(F.col("trips") * wet)
    sum_trips_temp = sum_or_zero(F.col("trips") * temp)
    return (
        count_trips_by_zone_hour(trips, period)
        .join(regressors, "pickup_hour", "left")
        .groupBy("pu_location_id")
        .agg(
            F.lit(hours_used).cast("long").alias("hours_used"),
            (
                inv_det * (sum_temp_sq * sum_trips_wet - sum_wet_temp * sum_trips_temp)
            ).alias("wet_effect"),
            (
                inv_det * (sum_wet_sq * sum_trips_temp - sum_wet_temp * sum_trips_wet)
            ).alias("temperature_effect"),
        )
    )
