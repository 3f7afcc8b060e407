"""Fraud signals and payout decisions for each trip, based on location, trip and payment evidence."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.fleet.events import has_event_type
from rainfare.fleet.tracks import summarize_trusted_tracks
from rainfare.fleet.trips import RECORD_COLUMNS, is_trip_record, get_latest_records
from rainfare.functions.geo import is_valid_fix
from rainfare.functions.numeric import amounts_differ, is_finite
from rainfare.operators.rules import Rule, is_rejected, tag
from rainfare.policy import DEFAULT_LIMITS, Limits

EVIDENCE_COLUMNS = (*RECORD_COLUMNS, "latitude", "longitude", "card_token")
CARD_WINDOW_KEYS = ["card_token", "window_start"]

PADDED_METER = "padded_meter"
CARD_BURST = "card_burst"


@dataclass(frozen=True)
class FraudPolicy:
    """Thresholds for the fraud signals.

    Road distance exceeds the straight-line distance between GPS fixes, but rarely by a factor of ``padded_ratio``.
    The ratio is only checked if the fixes span at least ``fix_coverage`` of the trip's duration.
    """

    padded_ratio: float = 2.0
    fix_coverage: float = 0.8
    burst_payments: int = 3
    limits: Limits = DEFAULT_LIMITS


DEFAULT_FRAUD_POLICY = FraudPolicy()


def is_evidence() -> Column:
    """Return whether an event is relevant to a fraud decision. Refunds and chargebacks arrive too late to count."""
    is_track_point = (
        is_valid_fix()
        & F.isnotnull("trip_id")
        & ~has_event_type("refund", "chargeback")
    )
    return is_trip_record() | is_track_point | has_event_type("payment")


def build_trip_evidence(
    events: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each trip's latest record with its validation result, trusted track summary and payment totals.

    ``events`` must already be deduplicated to first deliveries. It is scanned more than once.
    """
    payments = (
        events.filter(has_event_type("payment"))
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.count("card_token").alias("card_payments"),
            F.sum(F.when(is_finite("total_amount"), F.col("total_amount"))).alias(
                "paid_amount"
            ),
        )
    )
    return (
        get_latest_records(events, limits)
        .join(payments, "trip_id", "left")
        .join(
            summarize_trusted_tracks(events.filter(is_evidence()), limits),
            "trip_id",
            "left",
        )
        .fillna({"payment_count": 0, "card_payments": 0, "jumps": False})
        .withColumn("meter_ratio", F.try_divide("trip_distance", "track_miles"))
    )


def assign_card_windows(deliveries: DataFrame) -> DataFrame:
    """Assign each card payment to its three sliding windows (30-minute duration, 10-minute slide)."""
    payments = deliveries.filter(has_event_type("payment") & F.isnotnull("card_token"))
    windowed = payments.withColumn(
        "window", F.window("event_time", "30 minutes", "10 minutes")
    )
    return windowed.selectExpr(
        "card_token", "window.start AS window_start", "event_id", "trip_id"
    )


def find_card_burst_trips(
    windows: DataFrame, policy: FraudPolicy = DEFAULT_FRAUD_POLICY
) -> DataFrame:
    """Return the windows from ``assign_card_windows`` that reach the burst threshold, one row per window and trip."""
    payment_counts = windows.groupBy(*CARD_WINDOW_KEYS).agg(
        F.count_distinct("event_id").alias("payments")
    )
    bursts = payment_counts.filter(F.col("payments") >= policy.burst_payments)
    return (
        windows.join(bursts, CARD_WINDOW_KEYS, "left_semi")
        .select(*CARD_WINDOW_KEYS, "trip_id")
        .dropna()
        .distinct()
    )


def evaluate_fraud_signals(
    evidence: DataFrame, cities: DataFrame, policy: FraudPolicy = DEFAULT_FRAUD_POLICY
) -> DataFrame:
    """Compute each trip's ``signals`` and ``decision`` using only that trip's evidence."""
    has_coverage = F.col("track_seconds") >= policy.fix_coverage * F.col(
        "trip_duration_seconds"
    )
    rules = [
        Rule(
            PADDED_METER,
            ~is_rejected()
            & has_coverage
            & (F.col("meter_ratio") > policy.padded_ratio),
        ),
        Rule("implausible_record", is_rejected()),
        Rule("impossible_move", "jumps"),
        Rule(
            "payment_mismatch",
            amounts_differ(F.col("paid_amount"), F.col("total_amount")),
        ),
        Rule("unlisted_city", "city_currency IS NULL"),
        Rule("foreign_currency", "currency != city_currency"),
    ]
    enriched = evidence.join(
        cities.selectExpr("city", "currency AS city_currency"), "city", "left"
    )
    return tag(enriched, rules, into="signals").select(
        "trip_id",
        "vehicle_id",
        "city",
        _decision_expr(),
        "signals",
        "meter_ratio",
        "total_amount",
        "paid_amount",
    )


def with_card_holds(decisions: DataFrame, burst_trips: DataFrame) -> DataFrame:
    """Add the card burst signal to the trips in ``burst_trips`` and set their decision to 'hold'."""
    held_trips = burst_trips.selectExpr("trip_id", "true AS held").distinct()
    signals = F.when(F.col("held"), F.array_append("signals", CARD_BURST)).otherwise(
        F.col("signals")
    )
    flagged = decisions.join(held_trips, "trip_id", "left").withColumn(
        "signals", signals
    )
    return flagged.withColumn("decision", _decision_expr()).drop("held")


def _decision_expr() -> Column:
    """Map a trip's ``signals`` to a payout decision.

    A padded meter or card burst suggests deliberate fraud and results in 'hold'. Other signals usually indicate
    equipment or data quality issues and result in 'review'. Trips with no signals get 'pass'.
    """
    should_hold = F.arrays_overlap("signals", F.lit([PADDED_METER, CARD_BURST]))
    return (
        F.when(should_hold, "hold")
        .when(F.size("signals") > 0, "review")
        .otherwise("pass")
        .alias("decision")
    )
