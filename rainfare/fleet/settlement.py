"""Reconciliation of billed, paid and reversed amounts for each fleet trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.fleet.events import first_deliveries, has_event_type
from rainfare.fleet.trips import (
    LATEST_RECORD_ORDER,
    RECORD_COLUMNS,
    is_trip_record,
    validate_records,
)
from rainfare.functions.numeric import HALF_CENT, is_finite, sum_or_zero
from rainfare.operators.keyed import top_row_per_key
from rainfare.operators.rules import is_rejected
from rainfare.policy import DEFAULT_LIMITS, Limits


def reconcile_payments(
    deliveries: DataFrame, cities: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per trip with a payment discrepancy.

    ``finding`` is the first match among 'no_valid_trip', 'currency_mismatch', 'unpaid', 'underpaid', 'overpaid' and
    'reversed_beyond_payment'. Split payments are summed regardless of timing and compared with the trip's latest
    record, in that record's currency. Events without a currency, as in schema version 1, default to their city's.
    """
    is_transaction = (
        has_event_type("payment", "refund", "chargeback")
        & F.isnotnull("trip_id")
        & is_finite("total_amount")
    )

    def sum_amounts(*event_types: str) -> Column:
        return sum_or_zero(F.when(has_event_type(*event_types), F.col("total_amount")))

    events = (
        first_deliveries(deliveries, RECORD_COLUMNS, is_trip_record() | is_transaction)
        .join(cities.selectExpr("city", "currency AS city_currency"), "city", "left")
        .withColumn("currency", F.coalesce("currency", "city_currency"))
    )
    transaction_currency = F.when(is_transaction, F.col("currency"))
    trips = top_row_per_key(
        events,
        ["trip_id"],
        [is_trip_record(), *LATEST_RECORD_ORDER],
        payment_count=F.count_if(has_event_type("payment")),
        paid_amount=sum_amounts("payment"),
        reversed_amount=sum_amounts("refund", "chargeback"),
        currencies=F.array(F.min(transaction_currency), F.max(transaction_currency)),
    )
    finding = f"""CASE
        WHEN billed_amount IS NULL THEN IF(paid_amount != 0 OR reversed_amount != 0, 'no_valid_trip', NULL)
        WHEN exists(currencies, other -> other != currency) THEN 'currency_mismatch'
        WHEN billed_amount - paid_amount > {HALF_CENT} THEN IF(payment_count = 0, 'unpaid', 'underpaid')
        WHEN paid_amount - billed_amount > {HALF_CENT} THEN 'overpaid'
        WHEN reversed_amount - paid_amount > {HALF_CENT} THEN 'reversed_beyond_payment'
    END"""
    return (
        validate_records(trips, limits)
        .withColumn(
            "billed_amount",
            F.when(is_trip_record() & ~is_rejected(), F.col("total_amount")),
        )
        .withColumn("finding", F.expr(finding))
        .filter("finding IS NOT NULL")
        .select(
            "trip_id",
            "city",
            "finding",
            "billed_amount",
            "payment_count",
            "paid_amount",
            "reversed_amount",
        )
    )
