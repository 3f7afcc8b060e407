"""Named queries that run a batch job on a data directory, write to a new working directory and report on the output.

Some queries deliberately rerun their job to demonstrate that it is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.fleet.trips import get_valid_trips
from rainfare.operators import rules
from rainfare.operators.batches import split_by_position
from rainfare.operators.gates import GateError
from rainfare.plans.archive import EventArchive
from rainfare.plans.backfill import EnrichedTripTable, compute_revision_impact
from rainfare.plans.current_trips import CurrentTrips
from rainfare.plans.monthly import MonthlyOutputs, run_month
from rainfare.plans.outboxes import CommandOutbox, ReceiptRecovery
from rainfare.plans.quarantine import (
    REJECTED_TRIPS,
    REJECTED_WEATHER,
    QuarantineHistory,
    TripStore,
    quarantine,
)
from rainfare.plans.receipt_store import ReceiptStore
from rainfare.plans.reporting import REVENUE_INPUTS, publish_city_revenue
from rainfare.policy import DEFAULT_POLICY, RELAXED_LIMITS, Period, TripPolicy
from rainfare.sinks.datasets import Dataset
from rainfare.sinks.workspace import materialize, new_working_folder
from rainfare.sources.catalog import read_table, read_text_table, table_path
from rainfare.sources.weather_exports import parse_exports, unpack_exports
from rainfare.trips.validation import RAW_TIME_COLUMNS, validate_trips
from rainfare.weather.gates import PASS
from rainfare.weather.series import MEASURES
from rainfare.weather.validation import validate_weather


def _run_with_series(
    spark: SparkSession, data_dir: str, series: str, output_dir: str
) -> MonthlyOutputs:
    weather_dir = new_working_folder(spark, series)
    unpack_exports(
        read_table(spark, data_dir, "weather_files").filter(F.col("series") == series),
        weather_dir,
    )
    return run_month(spark, table_path(data_dir, "taxi_trips"), weather_dir, output_dir)


def monthly_trip_weather_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly pipeline on archived New York weather and return its report, or the failed gate's verdict."""
    try:
        return _run_with_series(
            spark, data_dir, "nyc_archive", new_working_folder(spark, "month")
        ).report
    except GateError as error:
        return spark.sql(
            "SELECT 'stopped' AS section, ? AS item, double(NULL) AS figure",
            args=[error.verdict],
        )


def monthly_run_stop_and_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantine row counts after each of five monthly runs into one directory on valid and invalid weather."""
    output_dir = new_working_folder(spark, "month")
    quarantines = [
        Dataset(spark, output_dir, name) for name in (REJECTED_TRIPS, REJECTED_WEATHER)
    ]
    runs = []
    for number, series in enumerate(
        ["nyc_archive", "nyc_legacy", "nyc_provisional", "nyc_revised", "nyc_archive"],
        1,
    ):
        try:
            _run_with_series(spark, data_dir, series, output_dir)
            verdict = PASS
        except GateError as error:
            verdict = error.verdict
        row_counts = [
            dataset.read().count() if dataset.exists() else 0 for dataset in quarantines
        ]
        runs.append((number, series, verdict, *row_counts))
    counts_schema = "stored_rejected_trips bigint, stored_rejected_weather bigint"
    return spark.createDataFrame(
        runs, f"run_number int, series string, verdict string, {counts_schema}"
    )


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per rejection reason for each input, along with its raw, accepted and rejected totals."""
    inputs = {
        table: validate_trips(read_table(spark, data_dir, table))
        for table in ("taxi_trips", "trip_uploads")
    }
    inputs["weather_files"] = validate_weather(
        parse_exports(read_text_table(spark, data_dir, "weather_files"))
    )
    return rules.reconciled_reason_counts(inputs)


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected trips to a quarantine and read them back."""
    validated_df = validate_trips(read_table(spark, data_dir, "taxi_trips"))
    return quarantine(
        validated_df, new_working_folder(spark, "quarantine"), REJECTED_TRIPS
    ).select(
        "vendor_id",
        "pu_location_id",
        "do_location_id",
        *RAW_TIME_COLUMNS,
        "pickup_time",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "trip_duration_seconds",
        "average_speed_mph",
        rules.format_reasons(),
    )


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected weather rows from all series to a quarantine and read them back."""
    validated_df = validate_weather(
        parse_exports(read_text_table(spark, data_dir, "weather_files"))
    )
    return quarantine(
        validated_df, new_working_folder(spark, "quarantine"), REJECTED_WEATHER
    ).select(
        "file_name",
        "line_number",
        "raw_weather_row",
        "utc_offset_seconds",
        "raw_time",
        "observed_at",
        *MEASURES,
        rules.format_reasons(),
    )


def quarantine_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rejection reason counts for a standard and a relaxed run, after retrying the standard run."""
    trips = read_table(spark, data_dir, "taxi_trips")
    policies = {
        "standard": DEFAULT_POLICY,
        "relaxed": TripPolicy(limits=RELAXED_LIMITS),
    }
    history = QuarantineHistory(spark, new_working_folder(spark, "quarantine"))
    for run_name in ("standard", "relaxed", "standard"):
        history.record(run_name, validate_trips(trips, policies[run_name]))
    return history.compare("standard", "relaxed")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine twice under a relaxed policy and return accepted and quarantined trip counts."""
    relaxed_policy = TripPolicy(Period("2023-12-31", "2024-02-02"), RELAXED_LIMITS)
    store = TripStore(spark, new_working_folder(spark, "trips"))
    store.load(read_table(spark, data_dir, "taxi_trips"))
    store.replay(relaxed_policy)
    store.replay(relaxed_policy)
    return store.census()


def weather_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per date whose category would change with the revised weather, to identify dates to backfill."""
    trips = read_table(spark, data_dir, "taxi_trips")
    exports = read_table(spark, data_dir, "weather_files")
    return compute_revision_impact(
        trips, exports, in_use="nyc_provisional", revised="nyc_revised"
    )


def enriched_trips_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the month with provisional weather, backfill two weeks twice with revised weather, and summarize by day."""
    trips = read_table(spark, data_dir, "taxi_trips")
    exports = read_table(spark, data_dir, "weather_files")
    backfill_policy = TripPolicy(Period("2024-01-08", "2024-01-22"))
    table = EnrichedTripTable(spark, new_working_folder(spark, "backfill"))
    table.store(trips, exports, "nyc_provisional", DEFAULT_POLICY)
    table.store(trips, exports, "nyc_revised", backfill_policy)
    table.store(trips, exports, "nyc_revised", backfill_policy)
    return table.daily_summary()


def event_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event log by arrival date, compact it by region and event date, and return the inventory."""
    archive = EventArchive(spark, new_working_folder(spark, "archive"))
    archive.archive(read_table(spark, data_dir, "fleet_events"))
    archive.compact(read_table(spark, data_dir, "cities"))
    return archive.inventory()


def silver_trips_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches of the event log, replay the first, and return the current fleet trips."""
    batches = split_by_position(
        read_table(spark, data_dir, "fleet_events"), F.col("delivery_id"), 3
    )
    trips = CurrentTrips(spark, new_working_folder(spark, "silver"))
    with trips.sized_for(table_path(data_dir, "fleet_events")):
        for batch in (*batches, batches[0]):
            trips.apply(batch)
    return trips.table.read().select(
        "trip_id",
        "event_id",
        "vehicle_id",
        "city",
        "pickup_time",
        "dropoff_time",
        "trip_distance",
        "total_amount",
        "currency",
        rules.format_reasons(),
    )


def gold_city_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily revenue and refunds per city, in dollars, as a reporting table."""
    inputs = (read_table(spark, data_dir, table) for table in REVENUE_INPUTS)
    return publish_city_revenue(*inputs, new_working_folder(spark, "gold"))


def receipt_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored receipts after two runs that issue missing receipts and new versions for corrected trips."""
    event_log = read_table(spark, data_dir, "fleet_events")
    trips = materialize(
        get_valid_trips(event_log).select("trip_id", "city", "total_amount")
    )
    store = ReceiptStore(spark, new_working_folder(spark, "receipts"))
    store.start_from(read_table(spark, data_dir, "receipts"))
    store.issue(trips)
    store.issue(trips)
    return store.receipts.read().selectExpr(
        "trip_id",
        "receipt_version",
        "total_amount",
        "idempotency_key IS NOT NULL AS is_new",
        "idempotency_key",
    )


def command_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue retries for unacknowledged commands until they expire, and return attempt counts per command."""
    inputs = (read_table(spark, data_dir, table) for table in CommandOutbox.inputs)
    return CommandOutbox(spark, new_working_folder(spark, "commands")).run(*inputs)


def receipt_outbox_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue retries, dead-letter rejected receipts, and return each receipt's delivery status."""
    inputs = (read_table(spark, data_dir, table) for table in ReceiptRecovery.inputs)
    return ReceiptRecovery(spark, new_working_folder(spark, "receipts")).run(*inputs)
