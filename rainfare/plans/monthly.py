"""Monthly job: validate trips and weather, quarantine rejected rows, enrich accepted trips and write a report.

The input quality gates check only the weather data and run before the first write, so the job fails fast and
leaves the previous outputs intact. The full trip dataset is never cached or shuffled: one scan writes the
quarantine, and a second reads five columns to feed all summaries.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.demand.summaries import COVERAGE_PERCENT_EXPR
from rainfare.operators import rules
from rainfare.operators.columns import union_by_name
from rainfare.operators.gates import GateError
from rainfare.plans.quarantine import REJECTED_TRIPS, REJECTED_WEATHER, quarantine
from rainfare.policy import DEFAULT_POLICY, Period, TripPolicy
from rainfare.session import run_concurrently
from rainfare.sinks.datasets import Dataset
from rainfare.sinks.workspace import cached, materialize
from rainfare.sources.weather_exports import read_weather
from rainfare.trips.validation import OUT_OF_PERIOD, validate_trips
from rainfare.weather.enrichment import accept_and_enrich
from rainfare.weather.gates import require_usable_series
from rainfare.weather.validation import validate_weather


@dataclass(frozen=True)
class MonthlyOutputs:
    """The three datasets of a completed run, read back from the output directory."""

    report: DataFrame
    rejected_trips: DataFrame
    rejected_weather: DataFrame


def run_month(
    spark: SparkSession,
    trips_path: str,
    weather_path: str,
    output_dir: str,
    policy: TripPolicy = DEFAULT_POLICY,
) -> MonthlyOutputs:
    """Process a Parquet trip file and one location's weather CSV exports, overwriting the previous outputs.

    The report has one ``figure`` per ``section`` and ``item``. Raises ``GateError`` if the weather data has an
    invalid header, no accepted rows, or a missing or duplicate hour in the period. It is also raised, before the
    report is written, if the accepted and enriched trip counts differ. The job always unpersists the data it
    cached and leaves the session open.
    """
    with cached(
        validate_weather(read_weather(spark, weather_path), policy.period)
    ) as weather:
        observations = rules.accepted(weather)
        require_usable_series(observations, policy.period)
        trips = spark.read.parquet(trips_path)
        validated_trips = validate_trips(trips, policy)

        rejected_trips, rejected_weather, totals = run_concurrently(
            spark,
            lambda: quarantine(validated_trips, output_dir, REJECTED_TRIPS),
            lambda: quarantine(weather, output_dir, REJECTED_WEATHER),
            lambda: _aggregate_trips(
                accept_and_enrich(trips, observations, policy, checked=True),
                policy.period,
            ),
        )
        metrics = union_by_name(
            _build_count_metrics(trips, rejected_trips, weather, totals),
            _build_rejection_metrics("trip_reasons", rejected_trips),
            _build_rejection_metrics("weather_reasons", rejected_weather),
            _build_weather_metrics(totals),
            _build_hourly_metrics(totals),
        )
        report = Dataset(spark, output_dir, "report")
        with cached(
            metrics.repartition(1).sortWithinPartitions("section", "item")
        ) as metrics:
            _require_all_enriched(metrics)
            report.replace(metrics)
    return MonthlyOutputs(report.read(), rejected_trips, rejected_weather)


def _aggregate_trips(enriched: DataFrame, period: Period) -> DataFrame:
    """Aggregate trips by weather category and hour of day. The result (at most 72 rows) feeds all trip summaries."""
    return materialize(
        enriched.groupBy(
            "weather_category", period.clock.hour_of_day("pickup_time").alias("hour")
        ).agg(
            F.count("*").alias("trips"),
            F.count_if(F.isnull("temperature_2m")).alias("unmatched"),
            F.sum("total_amount").alias("amount"),
            F.sum("trip_distance").alias("miles"),
        )
    )


def _build_count_metrics(
    trips: DataFrame, rejected_trips: DataFrame, weather: DataFrame, totals: DataFrame
) -> DataFrame:
    """Build the row count metrics used for reconciliation.

    The accepted trip count is derived from the source and the stored quarantine, and the enriched count from the
    join. Matching counts therefore show that neither path dropped or duplicated trips.
    """
    out_of_period = F.count_if(F.array_contains(rules.REASONS_COLUMN, OUT_OF_PERIOD))
    partial_counts = union_by_name(
        trips.agg(F.count("*").alias("raw_trips")),
        rejected_trips.agg(
            F.count("*").alias("rejected_trips"),
            out_of_period.alias("out_of_period_trips"),
        ),
        weather.agg(
            F.count("*").alias("raw_weather"),
            F.count_if(rules.is_rejected()).alias("rejected_weather"),
        ),
        totals.selectExpr("trips AS enriched_trips", "unmatched AS unmatched_trips"),
    )
    counts = (
        partial_counts.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in partial_counts.columns)
        )
        .withColumn("accepted_trips", F.expr("raw_trips - rejected_trips"))
        .withColumn("accepted_weather", F.expr("raw_weather - rejected_weather"))
        .withColumn("coverage_percent", F.round(F.expr(COVERAGE_PERCENT_EXPR), 4))
    )
    return counts.unpivot(
        F.lit("counts").alias("section"), counts.columns, "item", "figure"
    )


def _require_all_enriched(metrics: DataFrame) -> None:
    counts = dict(
        metrics.filter("section = 'counts'").select("item", "figure").collect()
    )
    if (accepted := counts["accepted_trips"]) != (enriched := counts["enriched_trips"]):
        raise GateError(
            "rows_differ",
            f"{accepted:.0f} trips were accepted, but {enriched:.0f} were enriched",
        )


def _build_rejection_metrics(section: str, rejected_df: DataFrame) -> DataFrame:
    return (
        rules.reason_counts(rejected_df)
        .toDF("item", "figure")
        .withColumn("section", F.lit(section))
    )


def _build_weather_metrics(totals: DataFrame) -> DataFrame:
    summary = totals.groupBy(F.col("weather_category").alias("item")).agg(
        F.sum("trips").alias("trip_count"),
        F.expr("round(sum(amount) / sum(trips), 2) AS average_total_amount"),
        F.expr("round(sum(miles) / sum(trips), 2) AS average_trip_distance"),
    )
    return summary.unpivot("item", None, "section", "figure")


def _build_hourly_metrics(totals: DataFrame) -> DataFrame:
    hourly_counts = totals.groupBy(F.format_string("%02d", "hour").alias("item")).agg(
        F.sum("trips").alias("figure")
    )
    return hourly_counts.withColumn("section", F.lit("hourly_trips"))
