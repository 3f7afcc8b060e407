"""Streaming payment matching and card velocity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.fleet.events import has_event_type
from rainfare.fleet.fraud import (
    CARD_WINDOW_KEYS,
    DEFAULT_FRAUD_POLICY,
    FraudPolicy,
    assign_card_windows,
)
from rainfare.functions import clock
from rainfare.operators.columns import union_by_name
from rainfare.operators.keyed import anti_join_null_safe
from rainfare.sinks.tables import BatchTable, KeyedTable
from rainfare.streaming.job import StreamJob

# Inclusive bounds on a matching payment's time, relative to trip completion.
EARLIEST_LAG_SECONDS = -5 * clock.MINUTE
LATEST_LAG_SECONDS = 60 * clock.MINUTE

_COMPLETION_COLUMNS = ["trip_id", "completion_event_id", "completed_at"]


class PaymentMatching(StreamJob):
    """Match completed trips to their payments, regardless of arrival order or lateness.

    An outer join would emit an unpaid trip only after the watermark had passed it. Instead, every completion
    is written immediately alongside the inner join's matches, and counts as unpaid until it has a match.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.entries = BatchTable(spark, output_dir, "payment_matches")

    def transform(self, stream: DataFrame) -> DataFrame:
        trip_events = stream.filter("trip_id IS NOT NULL")
        completions = trip_events.filter(has_event_type("trip_completed")).selectExpr(
            "trip_id", "event_id AS completion_event_id", "event_time AS completed_at"
        )
        payments = trip_events.filter(has_event_type("payment")).selectExpr(
            "trip_id",
            "event_id AS payment_event_id",
            "event_time AS paid_at",
            "total_amount AS paid_amount",
        )
        # Add a time bucket to the join key to reduce skew from a heavily reused trip_id. Buckets are as
        # wide as the allowed lag range, so that range always spans exactly two consecutive buckets.
        bucket_seconds = LATEST_LAG_SECONDS - EARLIEST_LAG_SECONDS
        first_bucket = clock.time_block_index(
            clock.add_seconds("completed_at", EARLIEST_LAG_SECONDS), bucket_seconds
        )
        bucketed_completions = completions.dropDuplicates().withColumn(
            "block", F.explode(F.array(first_bucket, first_bucket + 1))
        )
        bucketed_payments = payments.dropDuplicates().withColumn(
            "block", clock.time_block_index("paid_at", bucket_seconds)
        )
        matches = (
            bucketed_completions.join(bucketed_payments, ["trip_id", "block"])
            .withColumn("lag_seconds", clock.seconds_between("completed_at", "paid_at"))
            .filter(
                F.col("lag_seconds").between(EARLIEST_LAG_SECONDS, LATEST_LAG_SECONDS)
            )
            .select(
                *_COMPLETION_COLUMNS, "payment_event_id", "lag_seconds", "paid_amount"
            )
        )
        return union_by_name(matches, completions)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.entries.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the distinct matches, plus one row with null payment columns for each unmatched completion."""
        entries = self.entries.read()
        matches = entries.filter("payment_event_id IS NOT NULL")
        unpaid = anti_join_null_safe(
            entries.filter("payment_event_id IS NULL"), matches, _COMPLETION_COLUMNS
        )
        return matches.unionByName(unpaid).drop("completed_at").distinct()


class CardVelocity(StreamJob):
    """Emit a fraud signal when a card is used for several payments within a 30-minute window."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        policy: FraudPolicy = DEFAULT_FRAUD_POLICY,
    ) -> None:
        super().__init__(spark, output_dir)
        self.signals = KeyedTable(spark, output_dir, "card_signals", CARD_WINDOW_KEYS)
        self._policy = policy

    def transform(self, stream: DataFrame) -> DataFrame:
        # Streaming does not support distinct counts, and a set per window would grow large for a hot card. Instead,
        # unpivot payment and trip IDs into rows and deduplicate them, so each window's state is just two counts.
        return (
            assign_card_windows(stream)
            .selectExpr(
                *CARD_WINDOW_KEYS,
                "stack(2, true, event_id, false, trip_id) AS (is_payment, id)"
            )
            .filter("id IS NOT NULL")
            .dropDuplicates()
            .groupBy(*CARD_WINDOW_KEYS)
            .agg(
                F.expr("count_if(is_payment) AS payment_count"),
                F.expr("count_if(NOT is_payment) AS trip_count"),
            )
            .filter(F.col("payment_count") >= self._policy.burst_payments)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.signals.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return one signal per card and window, with its distinct payment and trip counts."""
        return self.signals.read()
