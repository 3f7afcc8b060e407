"""Named queries over the accepted New York trips and citywide weather feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.demand import summaries, weather_effects, zones
from rainfare.sources.catalog import read_table
from rainfare.trips.validation import accepted_trips
from rainfare.weather.enrichment import accept_and_enrich, weather_calendar
from rainfare.weather.validation import get_accepted_city_weather


def _load_accepted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_trips(read_table(spark, data_dir, "taxi_trips"))


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_accepted_city_weather(read_table(spark, data_dir, "city_weather"))


def _load_enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return accept_and_enrich(
        read_table(spark, data_dir, "taxi_trips"), _weather(spark, data_dir)
    )


def _load_weather_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_calendar(_weather(spark, data_dir))


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted trips with the temperature at the start of the pickup hour and the precipitation during it."""
    return _load_enriched_trips(spark, data_dir).select(
        "pickup_time",
        "trip_distance",
        "total_amount",
        "pickup_hour",
        "temperature_2m",
        "weather_code",
        "precipitation_interval_start",
        "precipitation",
        "weather_category",
    )


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean amount and mean distance for wet, dry and unknown weather."""
    return summaries.summarize_by_weather(_load_enriched_trips(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the month's trips by local pickup hour, including all 24 hours."""
    return summaries.compute_hourly_profile(_load_accepted_trips(spark, data_dir))


def weather_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily temperature and precipitation join coverage for accepted trips."""
    return summaries.compute_daily_match_coverage(_load_enriched_trips(spark, data_dir))


def precipitation_timing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that would change category if precipitation were assigned to the hour after its timestamp."""
    return summaries.compare_weather_alignment(
        _load_enriched_trips(spark, data_dir), _weather(spark, data_dir)
    )


def trip_metrics_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean trip metrics by temperature band and weather code, with subtotals and a grand total."""
    return summaries.summarize_by_conditions(_load_enriched_trips(spark, data_dir))


def route_weather_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median trip durations in wet and dry hours for each route."""
    return summaries.compute_route_slowdown(_load_enriched_trips(spark, data_dir))


def hourly_demand_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and weather for every hour of the month, including hours with no trips."""
    return weather_effects.build_demand_calendar(
        _load_accepted_trips(spark, data_dir), _load_weather_calendar(spark, data_dir)
    )


def wet_dry_demand_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trips per wet hour with trips per dry hour, by weekday and hour of day."""
    return weather_effects.compute_wet_dry_rates(
        hourly_demand_calendar(spark, data_dir)
    )


def zone_precipitation_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup zone's demand lift in wet hours, controlling for weekday and hour."""
    return weather_effects.compute_precipitation_lift(
        _load_accepted_trips(spark, data_dir), _load_weather_calendar(spark, data_dir)
    )


def weather_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's additional trips per wet hour and per degree, with weekday-hour fixed effects."""
    return weather_effects.estimate_weather_effects(
        _load_accepted_trips(spark, data_dir), _load_weather_calendar(spark, data_dir)
    )


def zone_peak_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup zones for each weekday and hour."""
    return zones.rank_busiest_zones(
        _load_accepted_trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones")
    )


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net vehicle inflow (drop-offs minus pickups) per zone."""
    return zones.compute_hourly_net_flow(_load_accepted_trips(spark, data_dir))


def zone_long_run_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stationary distribution of vehicles across zones with each zone's share of pickups."""
    return zones.compute_stationary_shares(_load_accepted_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times between zones, including pairs with no direct trips."""
    return zones.compute_shortest_travel_times(_load_accepted_trips(spark, data_dir))
