"""Data quality reports on rejected trips and their sensitivity to validation limits."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions import clock
from rainfare.functions.numeric import sum_or_zero
from rainfare.operators import rules
from rainfare.operators.columns import union_by_name
from rainfare.operators.sampling import sample_per_group
from rainfare.policy import DEFAULT_PERIOD, Limits, Period, TripPolicy
from rainfare.sinks.workspace import materialize
from rainfare.trips.validation import RAW_TIME_COLUMNS, validate_trips


def limit_sensitivity(
    trips: DataFrame,
    distances: Sequence[float],
    durations: Sequence[float],
    speeds: Sequence[float],
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute accepted and rejected trip counts and accepted-trip averages for each combination of limits.

    Trips are validated once against the loosest limits, then pre-aggregated by the strictest limit they
    satisfy in each dimension. The results for each combination are rolled up from these partial aggregates.
    """
    dimensions = {
        "max_distance_miles": (F.col("trip_distance"), 1, sorted(set(distances))),
        "max_duration_hours": (
            F.col("trip_duration_seconds"),
            clock.HOUR,
            sorted(set(durations)),
        ),
        "max_speed_mph": (F.col("average_speed_mph"), 1, sorted(set(speeds))),
    }
    *_, loosest_limits = (
        Limits(*values)
        for values in product(*(limits for _, _, limits in dimensions.values()))
    )
    limit_buckets = [
        F.coalesce(*(F.when(metric <= limit * scale, limit) for limit in limits)).alias(
            f"needs_{name}"
        )
        for name, (metric, scale, limits) in dimensions.items()
    ]
    totals = (
        validate_trips(trips, TripPolicy(period, loosest_limits))
        .groupBy(rules.is_rejected().alias("always_rejected"), *limit_buckets)
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("amount"),
            F.sum("trip_distance").alias("miles"),
        )
    )
    # Add a zero-count placeholder row so every combination appears even when the input is empty.
    totals = union_by_name(totals, trips.sparkSession.sql("SELECT 0L AS trips"))

    is_valid = ~F.col("always_rejected")
    for name, (_, _, limits) in dimensions.items():
        totals = totals.withColumn(name, F.explode(F.lit(limits)))
        is_valid &= F.col(f"needs_{name}") <= F.col(name)
    accepted, amount, miles = (
        sum_or_zero(F.when(is_valid, F.col(name)))
        for name in ("trips", "amount", "miles")
    )
    return totals.groupBy(*dimensions).agg(
        accepted.alias("accepted_trips"),
        (F.sum("trips") - accepted).alias("rejected_trips"),
        F.try_divide(amount, accepted).alias("average_total_amount"),
        F.try_divide(miles, accepted).alias("average_trip_distance"),
    )


def daily_rejection_rates(
    validated: DataFrame,
    period: Period = DEFAULT_PERIOD,
    baseline_days: int = 7,
    alert_factor: float = 2,
) -> DataFrame:
    """Compute daily rejection rates per vendor and flag those above `alert_factor` times the trailing baseline."""
    daily_counts = validated.groupBy(
        "vendor_id", period.clock.date("pickup_time").alias("pickup_date")
    ).agg(
        F.count("*").alias("raw_trips"),
        F.count_if(rules.is_rejected()).alias("rejected_trips"),
    )
    window = (
        Window.partitionBy("vendor_id")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_rate = F.sum("rejected_trips").over(window) / F.sum("raw_trips").over(
        window
    )
    rates = daily_counts.withColumns(
        {
            "rejection_rate": F.col("rejected_trips") / F.col("raw_trips"),
            "baseline_rate": F.when(F.isnotnull("pickup_date"), baseline_rate),
        }
    )
    return rates.withColumn(
        "alert",
        (rates.rejection_rate > alert_factor * rates.baseline_rate).eqNullSafe(True),
    )


def sample_for_review(
    validated: DataFrame, per_reason: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of trips per rejection reason, with each reason's total count."""
    review_columns = [*RAW_TIME_COLUMNS, "trip_distance", "total_amount"]
    rejected = materialize(
        rules.filter_rejected(validated).select(*review_columns, rules.REASONS_COLUMN)
    )
    exploded = rejected.select(
        F.explode(rules.REASONS_COLUMN).alias("reason"),
        *review_columns,
        rules.format_reasons(),
    )
    reason_totals = rules.reason_counts(rejected).withColumnRenamed(
        "flagged_rows", "reason_total"
    )
    sampled = sample_per_group(exploded, "reason", per_reason, seed).join(
        reason_totals, "reason"
    )
    return sampled.select(
        "reason", "sample_number", "reason_total", *exploded.columns[1:]
    )
