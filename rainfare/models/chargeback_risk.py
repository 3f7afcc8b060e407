"""Predict chargeback risk for card-paid trips using logistic regression on GPS track and payment features."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.fleet.events import first_deliveries, has_event_type
from rainfare.fleet.fraud import (
    EVIDENCE_COLUMNS,
    assign_card_windows,
    build_trip_evidence,
    find_card_burst_trips,
)
from rainfare.models.linear import feature_vector, linear_score
from rainfare.operators.rules import accepted
from rainfare.sinks.workspace import materialize

# Features derived from fleet.fraud.build_trip_evidence. All are currency-independent and bounded or log-scaled.
# Comparing speeds rather than distances tolerates missing GPS fixes at the start or end of a trip.
FEATURES = {
    "padding": "ln(least(greatest(try_divide(average_speed_mph * track_seconds, 3600 * track_miles), 1), 4))",
    "untracked": "coalesce(track_miles, 0) = 0",
    "jumps": "jumps",
    "log_speed": "log1p(average_speed_mph)",
    "log_miles": "log1p(trip_distance)",
    "log_payments": "ln(payment_count)",
    "card_burst": "card_burst IS TRUE",
    "payment_gap": "least(abs(try_divide(paid_amount, total_amount) - 1), 1)",
}


def label_card_trips(deliveries: DataFrame) -> DataFrame:
    """Return valid card-paid trips with their features and the ``charged_back`` label."""
    events = materialize(
        first_deliveries(deliveries, EVIDENCE_COLUMNS, F.isnotnull("trip_id"))
    )
    bursts = (
        find_card_burst_trips(assign_card_windows(events))
        .selectExpr("trip_id", "true AS card_burst")
        .distinct()
    )
    chargebacks = (
        events.filter(has_event_type("chargeback"))
        .selectExpr("trip_id", "true AS charged_back")
        .distinct()
    )
    return (
        accepted(build_trip_evidence(events))
        .filter("card_payments > 0")
        .join(bursts, "trip_id", "left")
        .join(chargebacks, "trip_id", "left")
        .selectExpr(
            "trip_id",
            "vehicle_id",
            "pickup_time",
            "charged_back IS TRUE AS charged_back",
            *(
                f"double({expression}) AS {name}"
                for name, expression in FEATURES.items()
            ),
        )
    )


def fit_risk_model(train_df: DataFrame) -> Column:
    """Fit the model and return a risk expression in [0, 1], or a constant if either class has no examples."""
    trip_count, chargeback_count = train_df.agg(
        F.count("*"), F.count_if("charged_back")
    ).first()
    if chargeback_count in (0, trip_count):
        return F.lit((chargeback_count + 1) / (trip_count + 2))
    features = [F.col(name) for name in FEATURES]
    examples = train_df.select(
        feature_vector(features), F.col("charged_back").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(examples)
    return 1 / (1 + F.exp(-linear_score(model, features)))


def score_holdout_trips(deliveries: DataFrame, train_until: datetime) -> DataFrame:
    """Train on card-paid trips picked up before ``train_until`` and return a ``risk`` score for the rest."""
    trips = materialize(label_card_trips(deliveries))
    is_training = F.col("pickup_time") < train_until
    risk = fit_risk_model(trips.filter(is_training))
    return trips.filter(~is_training).select(
        "trip_id", "vehicle_id", "charged_back", risk.alias("risk")
    )
