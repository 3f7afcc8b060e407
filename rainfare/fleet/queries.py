"""Named queries over the fleet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.fleet import (
    audits,
    commands,
    monitoring,
    objectives,
    receipts,
    settlement,
    tracks,
    trips,
)
from rainfare.operators.rules import format_reasons
from rainfare.policy import Period
from rainfare.sources import gateway_messages
from rainfare.sources.catalog import read_table, read_text_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fleet_events")


def city_trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid trips, enriched with their city's local time and weather."""
    enriched = trips.enrich_city_trips(
        trips.get_valid_trips(_log(spark, data_dir)),
        read_table(spark, data_dir, "cities"),
        read_table(spark, data_dir, "city_weather"),
    )
    return enriched.select(
        "trip_id",
        "city",
        "local_pickup",
        "pickup_hour",
        "temperature_2m",
        "precipitation",
        "weather_category",
    )


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips without a receipt, receipts without a trip, stale amounts and undelivered receipts."""
    valid_trips = trips.get_valid_trips(_log(spark, data_dir))
    return receipts.reconcile_receipts(
        valid_trips, read_table(spark, data_dir, "receipts")
    ).drop("city")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with underpayments, overpayments, currency mismatches or reversals exceeding the amount paid."""
    return settlement.reconcile_payments(
        _log(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def receipt_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered receipts per city at every UTC hour of the month, with the age of the oldest."""
    return receipts.compute_hourly_backlog(
        read_table(spark, data_dir, "receipts"), Period(time_zone="UTC")
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each message schema version."""
    return gateway_messages.profile_schema_drift(
        read_text_table(spark, data_dir, "gateway_messages")
    )


def ingestion_delay_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delays, redeliveries and vehicle clock skew per city and day."""
    return monitoring.compute_ingestion_delays(_log(spark, data_dir))


def command_ack_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many vehicle commands are acknowledged before they expire, per city and day."""
    return monitoring.compute_acknowledgement_rates(
        read_table(spark, data_dir, "vehicle_commands"), _log(spark, data_dir)
    )


def reposition_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each positioning command with the vehicle's next pickup and whether it was followed after expiry."""
    return commands.compute_reposition_outcomes(
        read_table(spark, data_dir, "vehicle_commands"), _log(spark, data_dir)
    )


def vehicle_offline_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a vehicle buffered its events for later replay."""
    return monitoring.find_offline_periods(_log(spark, data_dir))


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active vehicles per city and report the peak event rate."""
    return monitoring.estimate_active_vehicles(_log(spark, data_dir))


def zone_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare available vehicles with pickups per zone and hour."""
    return monitoring.compute_supply_and_demand(_log(spark, data_dir))


def impossible_vehicle_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive vehicle locations whose implied speed exceeds the maximum trip speed."""
    return tracks.find_impossible_moves(_log(spark, data_dir))


def meter_versus_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip's billed distance with the length of its GPS track."""
    return tracks.meter_versus_track(_log(spark, data_dir))


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered more than once, with the redelivery delay and whether the duplicates differ."""
    return audits.find_redelivered_events(_log(spark, data_dir))


def trip_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose start, completion or payment event is missing, duplicated or out of order."""
    return audits.find_incomplete_trips(_log(spark, data_dir)).withColumn(
        "findings", format_reasons("findings")
    )


def service_objective_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily SLO attainment for ingestion, validity, weather coverage, receipts and acknowledgements."""
    tables = ("fleet_events", "receipts", "vehicle_commands", "cities", "city_weather")
    return objectives.compute_daily_attainment(
        *(read_table(spark, data_dir, table) for table in tables)
    )
