"""Named queries over the trip tables in a data directory. Each uses the default policy unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.operators import profiling, rules
from rainfare.policy import RELAXED_LIMITS, Period, TripPolicy
from rainfare.sources.catalog import read_table
from rainfare.trips import duplicates, finance, quality, validation
from rainfare.trips.validation import RAW_TIME_COLUMNS, SOURCE_PICKUP


def _load_validated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_trips(read_table(spark, data_dir, "taxi_trips"))


def trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its normalized timestamps, duration, speed and all rejection reasons."""
    return _load_validated_trips(spark, data_dir).select(
        "pickup_time",
        "dropoff_time",
        "passenger_count",
        "trip_distance",
        "total_amount",
        "trip_duration_seconds",
        "average_speed_mph",
        rules.format_reasons(),
    )


def trip_time_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp strings of uploaded trips, keeping the raw values alongside."""
    uploads = validation.with_trip_metrics(read_table(spark, data_dir, "trip_uploads"))
    return uploads.select(
        "upload_id",
        *RAW_TIME_COLUMNS,
        "pickup_time",
        "dropoff_time",
        "trip_duration_seconds"
    )


def trip_validation_custom_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploaded trips for February 2024 against the relaxed limits."""
    policy = TripPolicy(Period("2024-02-01", "2024-03-01"), RELAXED_LIMITS)
    validated = validation.validate_trips(
        read_table(spark, data_dir, "trip_uploads"), policy
    )
    return validated.select("upload_id", "average_speed_mph", rules.format_reasons())


def trips_accepted_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the accepted trips from the monthly trip file and the uploads, whose schemas differ."""
    sources = {
        table: read_table(spark, data_dir, table)
        for table in ("taxi_trips", "trip_uploads")
    }
    return validation.union_accepted_trips(sources).select(
        "source_table",
        "upload_id",
        "vendor_id",
        "pu_location_id",
        "pickup_time",
        "dropoff_time",
        "passenger_count",
        "trip_distance",
        "tip_amount",
        "total_amount",
    )


def trips_out_of_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips picked up outside the analysis month, with all their rejection reasons."""
    out_of_period = validation.out_of_period_trips(
        read_table(spark, data_dir, "taxi_trips")
    )
    return out_of_period.select(
        "vendor_id", *RAW_TIME_COLUMNS, "total_amount", rules.format_reasons()
    )


def finite_value_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw trip measure: null and non-finite counts, and the range of finite values."""
    measures = [
        "passenger_count",
        "trip_distance",
        *finance.FARE_COMPONENTS,
        "total_amount",
    ]
    return profiling.profile_numeric_columns(
        read_table(spark, data_dir, "taxi_trips"), measures
    )


def custom_rule_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag raw trips using a custom rule list, in this case the fare consistency rules."""
    tagged = rules.tag(
        read_table(spark, data_dir, "taxi_trips"),
        finance.fare_rules(),
        into="rule_tags",
    )
    return tagged.select(
        SOURCE_PICKUP,
        "fare_amount",
        "tip_amount",
        "total_amount",
        rules.format_reasons("rule_tags"),
    )


def rejection_reason_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejection reasons co-occur, and how many trips are rejected solely by each rule."""
    return rules.reason_overlap(
        _load_validated_trips(spark, data_dir)
    ).withColumnRenamed("row_count", "trip_count")


def policy_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how stricter and looser validation limits affect accepted trip counts and means."""
    trips = read_table(spark, data_dir, "taxi_trips")
    return quality.limit_sensitivity(
        trips, distances=(50, 200, 500), durations=(3, 24, 48), speeds=(60, 100, 150)
    )


def daily_rejection_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's daily rejection rate, flagging days above twice the previous seven days' rate."""
    return quality.daily_rejection_rates(_load_validated_trips(spark, data_dir))


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 20 rejected trips per reason for manual review."""
    return quality.sample_for_review(_load_validated_trips(spark, data_dir))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of raw distance, duration, speed and amount, to calibrate the limits."""
    measures = [
        "trip_distance",
        "trip_duration_seconds",
        "average_speed_mph",
        "total_amount",
    ]
    trips = validation.with_trip_metrics(read_table(spark, data_dir, "taxi_trips"))
    return profiling.positive_quantiles(
        trips, measures, per_milles=(10, 500, 900, 990, 999)
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile negative-amount records with the charges they reverse."""
    return finance.match_refunds(read_table(spark, data_dir, "taxi_trips"))


def daily_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue by payment type, including refunds that validation would otherwise discard."""
    return finance.daily_revenue(_load_validated_trips(spark, data_dir))


def duplicate_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of accepted records that are likely duplicates of the same trip."""
    return duplicates.find_duplicate_clusters(
        validation.accepted_trips(read_table(spark, data_dir, "taxi_trips"))
    )
