"""Receipt reconciliation and delivery tracking. A trip's highest receipt version supersedes all earlier ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions import clock
from rainfare.functions.numeric import amounts_differ, is_finite
from rainfare.operators.keyed import top_row_per_key, join_skewed
from rainfare.policy import Period
from rainfare.weather.calendar import hour_start

MISSING_RECEIPT = "missing_receipt"
AMOUNT_DIFFERS = "amount_differs"


def reconcile_receipts(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Reconcile valid trips with their latest receipts and return one row per discrepancy.

    ``finding`` is the first match among 'missing_receipt', 'no_valid_trip', 'amount_differs' and 'undelivered'.
    """
    version_order = ["receipt_version", "receipt_id"]
    issued_receipts = receipts.selectExpr(
        "trip_id", *version_order, "total_amount AS receipt_amount", "delivered_at"
    )
    latest_receipts = top_row_per_key(issued_receipts, ["trip_id"], version_order)
    is_stale = ~is_finite("receipt_amount") | amounts_differ(
        F.col("receipt_amount"), F.col("trip_amount")
    )
    finding = (
        F.when(F.isnull("receipt_version"), MISSING_RECEIPT)
        .when(F.isnull("trip_amount"), "no_valid_trip")
        .when(is_stale, AMOUNT_DIFFERS)
        .when(F.isnull("delivered_at"), "undelivered")
    )
    return (
        trips.selectExpr("trip_id", "city", "total_amount AS trip_amount")
        .join(latest_receipts, "trip_id", "full")
        .select(
            "trip_id",
            "city",
            finding.alias("finding"),
            "trip_amount",
            "receipt_version",
            "receipt_amount",
        )
        .filter("finding IS NOT NULL")
    )


def build_due_receipts(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Build the receipts to insert: version 1 if a trip has none, or the next version if the amount is stale.

    ``idempotency_key`` and ``receipt_id`` depend only on the trip and version, so they are stable across retries.
    The ID is a negative hash to avoid collisions with sequential IDs generated by another system.
    """
    return (
        reconcile_receipts(trips, receipts)
        .filter(F.col("finding").isin(MISSING_RECEIPT, AMOUNT_DIFFERS))
        .withColumn("receipt_version", F.expr("coalesce(receipt_version, 0) + 1"))
        .selectExpr("trip_id", "receipt_version", "city", "trip_amount AS total_amount")
        .withColumn(
            "idempotency_key",
            F.concat_ws("-", F.lit("receipt"), "trip_id", "receipt_version"),
        )
        .withColumn("receipt_id", F.xxhash64("idempotency_key").bitwiseOR(-(2**63)))
    )


def with_delivery_status(receipts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add ``attempts``, ``copies_delivered``, ``original_key`` and ``status`` to each receipt.

    ``status`` is the first match among 'duplicated', 'delivered', 'superseded', 'dead_letter' (refused) and 'retry'.
    Log rows with the same timestamp, idempotency key and outcome count as one attempt. Recipients deduplicate by
    idempotency key, so each delivery without a key counts as a separate copy.
    """
    grouped_attempts = attempts.filter("receipt_id IS NOT NULL").groupBy(
        "receipt_id", "idempotency_key", "attempted_at", "outcome"
    )
    key_stats = (
        grouped_attempts.agg(F.min("log_id").alias("log_id"))
        .groupBy("receipt_id", "idempotency_key")
        .agg(
            F.count("*").alias("attempts"),
            F.expr("count_if(outcome = 'delivered') AS successes"),
            F.expr("bool_or(outcome = 'refused') AS refused"),
            F.expr("min(struct(attempted_at, log_id)) AS first_use"),
        )
    )
    receipt_stats = key_stats.groupBy("receipt_id").agg(
        F.sum("attempts").alias("attempts"),
        F.expr(
            "sum(IF(idempotency_key IS NULL, successes, least(successes, 1))) AS copies_delivered"
        ),
        F.bool_or("refused").alias("refused"),
        F.expr(
            "min_by(idempotency_key, first_use) FILTER (WHERE idempotency_key IS NOT NULL) AS original_key"
        ),
    )
    status = """CASE
        WHEN copies_delivered > 1 THEN 'duplicated'
        WHEN copies_delivered = 1 OR delivered_at IS NOT NULL THEN 'delivered'
        WHEN receipt_version < newest_version THEN 'superseded'
        WHEN refused THEN 'dead_letter'
        ELSE 'retry'
    END"""
    latest_versions = receipts.groupBy("trip_id").agg(
        F.max("receipt_version").alias("newest_version")
    )
    enriched = join_skewed(receipts, latest_versions, ["trip_id"]).join(
        receipt_stats, "receipt_id", "left"
    )
    with_status = enriched.fillna(0, ["attempts", "copies_delivered"]).withColumn(
        "status", F.expr(status)
    )
    return with_status.drop("newest_version", "refused")


def compute_hourly_backlog(receipts: DataFrame, period: Period) -> DataFrame:
    """Compute hourly snapshots of each city's pending receipt count and oldest pending age over the period.

    To avoid exploding a receipt into one row per pending hour, it emits an entry delta at its first snapshot and an
    exit delta at its last. Running totals over each city's snapshots then give the backlog.
    """

    def ceil_hour_index(timestamp_col: str) -> Column:
        return F.ceil(
            clock.seconds_between(F.lit(period.start), timestamp_col) / clock.HOUR
        )

    # F.least skips nulls, so undelivered receipts stay pending until the end of the period.
    pending_intervals = receipts.select(
        "city",
        "created_at",
        F.greatest(ceil_hour_index("created_at"), F.lit(0)).alias("first"),
        (F.least(ceil_hour_index("delivered_at"), F.lit(period.hours)) - 1).alias(
            "last"
        ),
    )
    deltas = pending_intervals.filter("first <= last").selectExpr(
        "city",
        "stack(2, first, 1, 0, NULL, last, 0, 1, created_at) AS (number, entering, leaving, created_at)",
    )
    hour_index = F.explode(F.sequence(F.lit(0), F.lit(period.hours - 1)))
    hour_spine = (
        receipts.select("city")
        .distinct()
        .select("city", hour_index, F.lit(0), F.lit(0), F.lit(None))
    )

    preceding_window = Window.partitionBy("city").orderBy("number")
    following_window = Window.partitionBy("city").orderBy(F.desc("number"))
    pending_count = F.sum(F.expr("entering - leaving")).over(preceding_window) + F.col(
        "leaving"
    )
    # If the backlog is non-empty, the oldest receipt that exits at or after this snapshot must already be pending.
    oldest_age = clock.seconds_between(
        F.min("created_at").over(following_window), hour_start(F.col("number"), period)
    )
    return (
        deltas.union(hour_spine)
        .groupBy("city", "number")
        .agg(
            F.sum("entering").alias("entering"),
            F.sum("leaving").alias("leaving"),
            F.min("created_at").alias("created_at"),
        )
        .select(
            "city",
            hour_start(F.col("number"), period).alias("checked_at"),
            pending_count.alias("pending_receipts"),
            F.when(pending_count > 0, oldest_age).alias("oldest_age_seconds"),
        )
    )
