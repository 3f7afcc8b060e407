"""The latest record of each fleet trip, with local time, weather enrichment and currency conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.fleet.events import first_deliveries, has_event_type
from rainfare.functions.clock import LocalClock
from rainfare.functions.numeric import is_finite, sum_or_zero
from rainfare.operators import rules
from rainfare.operators.columns import union_by_name
from rainfare.operators.keyed import top_row_per_key
from rainfare.policy import DEFAULT_LIMITS, Limits
from rainfare.trips.validation import trip_rules, with_duration_and_speed
from rainfare.weather.enrichment import join_weather, weather_by_pickup_hour
from rainfare.weather.validation import MEASUREMENT_RULES

RECORD_COLUMNS = (
    "trip_id",
    "event_type",
    "event_time",
    "vehicle_id",
    "city",
    "pickup_time",
    "dropoff_time",
    "passenger_count",
    "trip_distance",
    "total_amount",
    "currency",
)
LATEST_RECORD_ORDER = ("event_time", "event_id")
REPORTING_CURRENCY = "USD"


def is_trip_record() -> Column:
    """Check whether an event contains a full trip record. A correction does not require a prior completion event."""
    return has_event_type("trip_completed", "trip_corrected") & F.isnotnull("trip_id")


def validate_records(records: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add duration, speed and ``rejection_reasons`` using the trip file rules, without a date range check."""
    return rules.tag(with_duration_and_speed(records), trip_rules(limits))


def get_latest_records(events: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the latest record for each trip with its ``rejection_reasons``, even if that record is invalid."""
    records = events.filter(is_trip_record()).select("event_id", *RECORD_COLUMNS)
    return validate_records(
        top_row_per_key(records, ["trip_id"], LATEST_RECORD_ORDER), limits
    )


def get_valid_trips(
    deliveries: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the trips in an event log whose latest record passes validation."""
    return rules.accepted(
        get_latest_records(
            first_deliveries(deliveries, RECORD_COLUMNS, is_trip_record()), limits
        )
    )


def filter_valid_cities(cities: DataFrame) -> DataFrame:
    """Keep cities whose IANA time zone is recognized by the JVM that will convert their timestamps."""
    java = cities.sparkSession._jvm.java
    jvm_zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())
    # Java adds non-IANA zones under SystemV, and supports three IANA zones only as short IDs.
    zone_ids = F.split(F.lit(f"{jvm_zone_ids},EST,HST,MST"), ",")
    return cities.filter(
        F.array_contains(zone_ids, cities.time_zone)
        & ~cities.time_zone.startswith("SystemV/")
    )


def enrich_city_trips(
    trips: DataFrame, cities: DataFrame, city_weather: DataFrame
) -> DataFrame:
    """Add ``local_pickup``, ``pickup_hour`` and the weather for each trip's city.

    Trips in unknown cities are kept, without local times or weather.
    """
    city_clock = LocalClock(F.col("time_zone"))
    time_cols = {
        "local_pickup": city_clock.wall_clock("pickup_time"),
        "pickup_hour": city_clock.hour_start("pickup_time"),
    }
    local_trips = trips.join(
        filter_valid_cities(cities).select("city", "time_zone"), "city", "left"
    ).withColumns(time_cols)
    hourly_weather = weather_by_pickup_hour(
        rules.filter_passing(city_weather, MEASUREMENT_RULES), ["city"]
    )
    return join_weather(local_trips.drop("time_zone"), hourly_weather, ["city"])


def city_daily_revenue(
    deliveries: DataFrame,
    cities: DataFrame,
    fx_rates: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Aggregate the revenue and refunds of valid trips in USD, per known city and local pickup date.

    Each trip is converted at the latest valid FX rate on or before its pickup date. Its refunds use the same rate,
    regardless of when they were issued. Trips without a rate are counted as ``unconverted_trips``.
    """
    is_refund = (
        has_event_type("refund") & F.isnotnull("trip_id") & is_finite("total_amount")
    )
    events = first_deliveries(deliveries, RECORD_COLUMNS, is_trip_record() | is_refund)
    with_refunds = top_row_per_key(
        events,
        ["trip_id"],
        [is_trip_record(), *LATEST_RECORD_ORDER],
        refunded=F.sum(F.when(is_refund, F.col("total_amount"))),
    )
    totals = (
        rules.accepted(validate_records(with_refunds.filter(is_trip_record()), limits))
        .join(
            filter_valid_cities(cities).withColumnRenamed("currency", "city_currency"),
            "city",
        )
        .groupBy(
            "city",
            LocalClock(F.col("time_zone")).date("pickup_time").alias("local_date"),
            F.coalesce("currency", "city_currency").alias("currency"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("refunded").alias("refunds"),
        )
    )
    return (
        _with_fx_rate(totals, fx_rates)
        .groupBy("city", "local_date")
        .agg(
            F.sum("trips").alias("trip_count"),
            sum_or_zero(F.when(F.isnull("rate"), F.col("trips"))).alias(
                "unconverted_trips"
            ),
            sum_or_zero(F.expr("revenue * rate")).alias("revenue_usd"),
            sum_or_zero(F.expr("refunds * rate")).alias("refunds_usd"),
        )
    )


def _with_fx_rate(totals: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``rate`` with an as-of join. Each currency's window partition has at most one total per day and city."""
    valid_rates = fx_rates.filter(
        is_finite("usd_per_unit") & (fx_rates.usd_per_unit > 0)
    ).selectExpr("currency", "rate_date AS local_date", "usd_per_unit")
    # The default window frame includes all rows with the current date, so a same-day rate applies.
    latest_rate = F.last("usd_per_unit", ignorenulls=True).over(
        Window.partitionBy("currency").orderBy("local_date")
    )
    return (
        union_by_name(totals, valid_rates)
        .withColumn(
            "rate",
            F.when(F.col("currency") == REPORTING_CURRENCY, 1.0).otherwise(latest_rate),
        )
        .filter("usd_per_unit IS NULL")
    )
