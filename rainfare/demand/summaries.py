"""Summaries of accepted and enriched trips. Map-side partial aggregation avoids skew from hot keys."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.operators.ranks import exact_median
from rainfare.policy import DEFAULT_PERIOD, Period
from rainfare.weather.enrichment import weather_category

# Percentage of trips matched to a temperature reading; null when there are no trips.
COVERAGE_PERCENT_EXPR = "100 * (1 - try_divide(unmatched_trips, accepted_trips))"


def summarize_by_weather(enriched: DataFrame) -> DataFrame:
    """Compute trip count, mean amount and mean distance (to two decimals), grouped and sorted by weather category."""
    mean_exprs = [
        F.round(F.mean(name), 2).alias(f"average_{name}")
        for name in ("total_amount", "trip_distance")
    ]
    return (
        enriched.groupBy("weather_category")
        .agg(F.count("*").alias("trip_count"), *mean_exprs)
        .sort("weather_category")
    )


def compute_hourly_profile(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count trips by local pickup hour across all dates, returning every hour from 0 to 23 in order."""
    hour = period.clock.hour_of_day("pickup_time")
    pickups = trips.select(hour.alias("pickup_hour_of_day"), F.lit(1).alias("trips"))
    hour_spine = trips.sparkSession.range(24, numPartitions=1).selectExpr(
        "int(id)", "0"
    )
    totals = (
        pickups.union(hour_spine)
        .groupBy("pickup_hour_of_day")
        .agg(F.sum("trips").alias("trip_count"))
    )
    return totals.sort("pickup_hour_of_day")


def compute_daily_match_coverage(
    enriched: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report temperature and precipitation join coverage for every date in the period.

    ``coverage_percent`` is based on temperature only and is null for dates with no trips.
    """
    start_date = date.fromisoformat(period.start_date)
    end_date = date.fromisoformat(period.end_date)
    date_spine = enriched.sparkSession.range(
        (end_date - start_date).days, numPartitions=1
    ).select(
        F.date_add(F.lit(period.start_date), F.col("id").cast("int")).alias(
            "pickup_date"
        )
    )
    daily_counts = enriched.groupBy(
        period.clock.date("pickup_time").alias("pickup_date")
    ).agg(
        F.count("*").alias("accepted_trips"),
        F.count_if(F.isnull("temperature_2m")).alias("unmatched_trips"),
        F.count_if(F.isnull("precipitation")).alias("missing_precipitation_trips"),
    )
    return (
        date_spine.join(daily_counts, "pickup_date", "left")
        .fillna(0)
        .withColumn("coverage_percent", F.expr(COVERAGE_PERCENT_EXPR))
    )


def compare_weather_alignment(
    enriched: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count trips and hours by assigned weather category and by the category a same-timestamp join would give."""
    unshifted_weather = observations.selectExpr(
        "observed_at AS pickup_hour", "precipitation AS stamped"
    )
    return (
        enriched.groupBy("pickup_hour", "weather_category")
        .agg(F.count("*").alias("trips"))
        .join(unshifted_weather, "pickup_hour", "left")
        .groupBy(
            weather_category("stamped").alias("same_stamp_category"), "weather_category"
        )
        .agg(F.sum("trips").alias("trip_count"), F.count("*").alias("hour_count"))
    )


def summarize_by_conditions(
    enriched: DataFrame, band_degrees: float = 5.0
) -> DataFrame:
    """Compute mean trip metrics by temperature band and weather code, with subtotals and a grand total.

    ``breakdown`` distinguishes subtotals from groups with a null temperature or code. The cube runs on
    pre-aggregated sums to avoid expanding every trip into four rows.
    """
    metric_aliases = {
        "total_amount": "average_total_amount",
        "trip_distance": "average_trip_distance",
        "trip_duration_seconds": "average_duration_seconds",
    }
    # Validation does not bound temperatures, so floor could overflow its 64-bit integer result.
    # Doubles of magnitude 2**53 or more are already whole numbers and can skip it.
    scaled_temp = F.col("temperature_2m") / band_degrees
    band = (
        F.when(F.abs(scaled_temp) < 2**53, F.floor(scaled_temp)).otherwise(scaled_temp)
        * band_degrees
    )
    breakdown = F.get(
        F.lit(["band_and_code", "band", "code", "all"]), F.grouping_id().cast("int")
    )
    return (
        enriched.groupBy(band.alias("temperature_band"), "weather_code")
        .agg(
            F.count("*").alias("trips"),
            *(F.sum(name).alias(name) for name in metric_aliases),
        )
        .cube("temperature_band", "weather_code")
        .agg(
            breakdown.alias("breakdown"),
            F.sum("trips").alias("trip_count"),
            *(
                (F.sum(name) / F.sum("trips")).alias(alias)
                for name, alias in metric_aliases.items()
            ),
        )
        .select(
            "breakdown",
            "temperature_band",
            "weather_code",
            "trip_count",
            *metric_aliases.values(),
        )
    )


def compute_route_slowdown(enriched: DataFrame) -> DataFrame:
    """Compare exact median durations in wet and dry hours for each route with trips in both."""
    route_keys = ["pu_location_id", "do_location_id"]
    eligible_trips = enriched.dropna(subset=[*route_keys, "precipitation"]).withColumn(
        "wet", F.col("precipitation") > 0
    )
    return (
        exact_median(eligible_trips, [*route_keys, "wet"], "trip_duration_seconds")
        .groupBy(*route_keys)
        .agg(
            F.expr("max(value_count) FILTER (WHERE wet) AS wet_trips"),
            F.expr("max(value_count) FILTER (WHERE NOT wet) AS dry_trips"),
            F.expr("max(median) FILTER (WHERE wet) AS wet_median_seconds"),
            F.expr("max(median) FILTER (WHERE NOT wet) AS dry_median_seconds"),
        )
        .filter("wet_trips > 0 AND dry_trips > 0")
        .withColumn("slowdown", F.expr("wet_median_seconds / dry_median_seconds"))
    )
