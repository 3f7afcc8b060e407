"""Service level objectives (SLOs) for the pipeline and their daily attainment.

Each objective is a target success rate. They cover ingestion latency, trip record validity, weather coverage
of valid trips, receipt delivery latency and command acknowledgement.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.fleet.events import first_deliveries, has_event_type
from rainfare.fleet.monitoring import with_acknowledgement
from rainfare.fleet.trips import (
    RECORD_COLUMNS,
    enrich_city_trips,
    is_trip_record,
    get_latest_records,
)
from rainfare.functions import clock
from rainfare.operators.columns import union_by_name
from rainfare.operators.rules import is_rejected
from rainfare.sinks.workspace import materialize

_COMMON_EVENT_COLUMNS = ("city", "event_time", "ingested_at")


@dataclass(frozen=True)
class ServiceObjectives:
    """Latency thresholds and target success rates. Each target field is named after its objective."""

    ingestion_seconds: int = 5 * clock.MINUTE
    receipt_seconds: int = clock.HOUR
    prompt_ingestion: float = 0.9
    valid_trip_records: float = 0.95
    weather_coverage: float = 0.95
    prompt_receipts: float = 0.9
    command_acknowledgement: float = 0.75


DEFAULT_OBJECTIVES = ServiceObjectives()


def compute_daily_attainment(
    deliveries: DataFrame,
    receipts: DataFrame,
    commands: DataFrame,
    cities: DataFrame,
    city_weather: DataFrame,
    objectives: ServiceObjectives = DEFAULT_OBJECTIVES,
) -> DataFrame:
    """Compute daily and rolling 7-day success rates per objective, city and UTC date.

    ``status`` is 'met' if the daily rate reaches the target, 'alert' if both rates miss it, and 'warning' if only
    the daily rate does. This avoids paging anyone over one bad day in a small city. Events timestamped after their
    ingestion time indicate clock skew and are excluded from the ingestion objective.
    """

    def build_outcomes(
        df: DataFrame, timestamp_col: str, **success_conditions: Column
    ) -> DataFrame:
        """Return one row per input row and objective. Null outcomes are filtered out before aggregation."""
        outcomes = [
            F.struct(F.lit(name), F.lit(float(getattr(objectives, name))), condition)
            for name, condition in success_conditions.items()
        ]
        service_date = clock.utc_date(timestamp_col).alias("service_date")
        return df.select(
            "city",
            service_date,
            F.inline(F.array(*outcomes)).alias("objective", "target", "went_well"),
        )

    def is_within(seconds: int, start_col: str, end_col: str) -> Column:
        return (clock.seconds_between(start_col, end_col) <= seconds).eqNullSafe(True)

    # Scan the event log once for three objectives. Keep detail columns only for trip records and acknowledgements.
    detail_cols = [
        name
        for name in (*RECORD_COLUMNS, "command_id")
        if name not in _COMMON_EVENT_COLUMNS
    ]
    with_details = deliveries.withColumn(
        "details",
        F.when(is_trip_record() | has_event_type("command_ack"), F.struct(detail_cols)),
    )
    deduplicated = first_deliveries(with_details, [*_COMMON_EVENT_COLUMNS, "details"])
    events = materialize(
        deduplicated.select("event_id", *_COMMON_EVENT_COLUMNS, "details.*")
    )
    trips = get_latest_records(events)
    has_weather = F.expr("temperature_2m IS NOT NULL AND precipitation IS NOT NULL")
    has_valid_time = F.expr("event_time <= ingested_at")
    ingested_in_time = F.when(
        has_valid_time,
        is_within(objectives.ingestion_seconds, "event_time", "ingested_at"),
    )
    delivered_in_time = is_within(
        objectives.receipt_seconds, "created_at", "delivered_at"
    )
    all_outcomes = union_by_name(
        build_outcomes(events, "ingested_at", prompt_ingestion=ingested_in_time),
        build_outcomes(receipts, "created_at", prompt_receipts=delivered_in_time),
        build_outcomes(
            enrich_city_trips(trips, cities, city_weather),
            "event_time",
            valid_trip_records=~is_rejected(),
            weather_coverage=F.when(~is_rejected(), has_weather),
        ),
        build_outcomes(
            with_acknowledgement(commands, events),
            "issued_at",
            command_acknowledgement=F.expr("acked_at <= expires_at IS TRUE"),
        ),
    )
    return _aggregate_daily_attainment(all_outcomes.filter("went_well IS NOT NULL"))


def _aggregate_daily_attainment(outcomes: DataFrame) -> DataFrame:
    weekly_window = (
        Window.partitionBy("objective", "city")
        .orderBy(F.unix_date("service_date"))
        .rangeBetween(-6, 0)
    )
    status = "CASE WHEN attainment >= target THEN 'met' WHEN weekly_attainment < target THEN 'alert' ELSE 'warning' END"
    return (
        outcomes.groupBy("objective", "city", "service_date", "target")
        .agg(F.count("*").alias("cases"), F.count_if("went_well").alias("good_cases"))
        .withColumn("attainment", F.expr("good_cases / cases"))
        .withColumn(
            "weekly_attainment",
            F.sum("good_cases").over(weekly_window)
            / F.sum("cases").over(weekly_window),
        )
        .withColumn("status", F.expr(status))
    )
