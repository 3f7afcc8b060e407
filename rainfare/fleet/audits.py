"""Audit the event log assumptions other jobs rely on: identical redeliveries and complete trip lifecycles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.fleet.events import first_deliveries, has_event_type
from rainfare.fleet.trips import is_trip_record
from rainfare.functions import clock
from rainfare.functions.numeric import HALF_CENT, is_finite
from rainfare.operators.rules import Rule, tag
from rainfare.sinks.workspace import materialize

# Delivery metadata. All other columns are event payload and should be identical across redeliveries.
_DELIVERY_COLUMNS = ("event_id", "delivery_id", "ingested_at")

LIFECYCLE_RULES = (
    Rule("no_start", "starts = 0"),
    Rule("no_completion", "completions = 0"),
    Rule("repeated_start", "starts > 1"),
    Rule("repeated_completion", "completions > 1"),
    Rule("completed_before_start", "completed_at < started_at"),
    Rule("unpaid", "completions > 0 AND payments = 0"),
    Rule("repeated_payment", f"payments > 1 AND overpaid_by > {HALF_CENT}"),
    Rule("paid_before_start", "paid_at < started_at"),
    Rule("reversal_without_payment", "reversals > 0 AND payments = 0"),
    Rule("several_vehicles", "several_vehicles"),
)


def find_redelivered_events(deliveries: DataFrame) -> DataFrame:
    """Return events delivered more than once, with their ingestion time spread and ``differing_fields``.

    The spread shows how long deduplication state must be retained, and the differing fields show what deduplication
    discards. Duplicates are found by id first, so only their rows need a field-by-field comparison.
    """

    def flag_differing_field(name: str) -> Column:
        field_hash = F.xxhash64(name, F.isnull(name))
        return F.when(F.min(field_hash) != F.max(field_hash), name)

    payload_cols = [
        name for name in deliveries.columns if name not in _DELIVERY_COLUMNS
    ]
    duplicate_ids = materialize(
        deliveries.groupBy("event_id").count().filter("count > 1").drop("count")
    )
    return (
        deliveries.join(duplicate_ids, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("delivery_id").alias("first_delivery_id"),
            clock.seconds_between(F.min("ingested_at"), F.max("ingested_at")).alias(
                "spread_seconds"
            ),
            F.concat_ws(",", *map(flag_differing_field, payload_cols)).alias(
                "differing_fields"
            ),
        )
    )


def find_incomplete_trips(deliveries: DataFrame) -> DataFrame:
    """Return trips that violate ``LIFECYCLE_RULES``, listing every violation in ``findings``.

    A valid trip has one start, one completion and a payment, all from one vehicle. Multiple payments are flagged as
    duplicates only if their sum exceeds the highest billed amount, so split payments that add up are allowed.
    """
    is_start = has_event_type("trip_started")
    is_completion = has_event_type("trip_completed")
    is_payment = has_event_type("payment")
    amount = F.when(is_finite("total_amount"), F.col("total_amount"))
    columns = ["trip_id", "vehicle_id", "event_type", "event_time", "total_amount"]
    lifecycles = (
        first_deliveries(deliveries, columns, F.isnotnull("trip_id"))
        .groupBy("trip_id")
        .agg(
            F.min(F.when(is_start, F.col("event_time"))).alias("started_at"),
            F.min(F.when(is_completion, F.col("event_time"))).alias("completed_at"),
            F.min(F.when(is_payment, F.col("event_time"))).alias("paid_at"),
            F.count_if(is_start).alias("starts"),
            F.count_if(is_completion).alias("completions"),
            F.count_if(is_payment).alias("payments"),
            F.count_if(has_event_type("refund", "chargeback")).alias("reversals"),
            (
                F.sum(F.when(is_payment, amount))
                - F.max(F.when(is_trip_record(), amount))
            ).alias("overpaid_by"),
            F.expr("min(vehicle_id) != max(vehicle_id) AS several_vehicles"),
        )
    )
    invalid_trips = tag(lifecycles, LIFECYCLE_RULES, into="findings").filter(
        "size(findings) > 0"
    )
    return invalid_trips.drop("overpaid_by", "several_vehicles")
