"""Named queries that replay a table from a data directory through a streaming job and return the final result.

The table is replayed in two or more micro-batches. The job stops after the first and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from rainfare.operators.rules import accepted, format_reasons
from rainfare.policy import Period
from rainfare.sinks.workspace import new_working_folder
from rainfare.sources.catalog import read_table, table_path
from rainfare.streaming import activity, decisions, intake, lakehouse, payments
from rainfare.streaming.job import StreamJob


def _replay_job[Job: StreamJob](
    job_class: type[Job], spark: SparkSession, data_dir: str
) -> Job:
    job = job_class.from_data_folder(
        spark, data_dir, new_working_folder(spark, job_class.__name__)
    )
    job.replay(table_path(data_dir, job_class.source_table))
    return job


def stream_trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming trips to the enriched or quarantine table and count them by date and label."""
    return _replay_job(intake.TripIntake, spark, data_dir).result()


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming weather exports into an hourly table and report what was dropped from each series."""
    return _replay_job(intake.WeatherIntake, spark, data_dir).result()


def stream_message_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive gateway messages, decode or dead-letter them, and verify the output against an archive replay."""
    job = _replay_job(intake.MessageIntake, spark, data_dir)
    job.verify_against_archive()
    return job.result()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once event log to one row per event."""
    events = _replay_job(intake.EventDeduplication, spark, data_dir).result()
    return events.select(
        "event_id",
        "delivery_id",
        "vehicle_id",
        "event_type",
        "event_time",
        "ingested_at",
        "trip_id",
        "total_amount",
    )


def stream_fleet_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily weather metrics incrementally through bronze, silver and gold, and verify them against a rebuild."""
    job = _replay_job(lakehouse.FleetLakehouse, spark, data_dir)
    job.verify_against_bronze()
    return job.result()


def stream_late_weather_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's weather before and after backfilling one week of late-arriving observations."""
    weather = read_table(spark, data_dir, "city_weather")
    is_late = Period("2024-01-15", "2024-01-22", "UTC").contains("observed_at")
    output_dir = new_working_folder(spark, "lakehouse")
    job = lakehouse.FleetLakehouse(
        spark,
        output_dir,
        read_table(spark, data_dir, "cities"),
        weather.filter(~is_late),
    )
    inbox = job.replay(table_path(data_dir, "fleet_events"))
    backfill_batch_id = job.gold.next_batch()
    job.receive_weather(weather.filter(is_late))
    job.start(inbox).awaitTermination()
    job.verify_against_bronze()

    before = job.silver.read(before=backfill_batch_id).selectExpr(
        "trip_id",
        "temperature_2m AS temperature_before",
        "weather_category AS category_before",
    )
    weather_columns = [
        *before.columns[1:],
        "temperature_2m",
        "precipitation",
        "weather_category",
    ]
    return (
        accepted(job.silver.read())
        .join(before, "trip_id")
        .select("trip_id", "city", "local_date", *weather_columns)
    )


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving pickups per city and event-time hour."""
    return _replay_job(activity.HourlyDemand, spark, data_dir).result()


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's current location and availability."""
    return _replay_job(activity.VehicleState, spark, data_dir).result()


def stream_vehicle_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's events into shifts."""
    return _replay_job(activity.VehicleShifts, spark, data_dir).result()


def stream_trip_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match completed trips to payments, keeping trips with no payment in the allowed time range."""
    return _replay_job(payments.PaymentMatching, spark, data_dir).result()


def stream_card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with three or more payments within a 30-minute window."""
    return _replay_job(payments.CardVelocity, spark, data_dir).result()


def live_fraud_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trip as pass, hold or review based on its location, trip and payment signals."""
    fraud_decisions = _replay_job(decisions.FraudDecisions, spark, data_dir).result()
    return fraud_decisions.withColumn("signals", format_reasons("signals"))


def vehicle_positioning_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate commands at 15-minute intervals to reposition surplus idle vehicles toward expected unmet demand."""
    return _replay_job(decisions.VehiclePositioning, spark, data_dir).result()
