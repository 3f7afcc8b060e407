"""Current-state table of fleet trips, updated incrementally from batches of the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.fleet.trips import RECORD_COLUMNS, is_trip_record, get_latest_records
from rainfare.functions import clock
from rainfare.policy import DEFAULT_LIMITS, Limits
from rainfare.sinks.tables import DailyTable
from rainfare.streaming.job import StreamJob
from rainfare.streaming.ledger import TripLedger


class CurrentTrips(StreamJob):
    """Maintains the latest record for each trip, with rejection reasons if it is invalid.

    Each batch recomputes only the affected trips and reads only their day partitions. The final table is the same
    regardless of how the log is batched, the order of the batches, or how often a batch is replayed.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, limits: Limits = DEFAULT_LIMITS
    ) -> None:
        super().__init__(spark, output_dir)
        self.ledger = TripLedger(spark, output_dir, RECORD_COLUMNS)
        self.table = DailyTable(spark, output_dir, "silver_trips", ["trip_id"])
        self.limits = limits

    def apply(self, deliveries: DataFrame) -> None:
        """Merge ``deliveries`` as the next batch. If interrupted, retry with the same deliveries."""
        staging_dir = f"{self.output_dir}/applied_pieces"
        record_columns = [
            F.when(is_trip_record(), F.col(name)).alias(name) for name in RECORD_COLUMNS
        ]
        deliveries.select("event_id", "delivery_id", *record_columns).write.mode(
            "append"
        ).parquet(staging_dir)
        self.start(staging_dir).awaitTermination()

    def dated(self, records: DataFrame) -> DataFrame:
        """Add the ``day`` partition column: the UTC date of ``pickup_time``, falling back to ``event_time``."""
        return records.withColumn(
            "day", clock.utc_date(F.coalesce("pickup_time", "event_time"))
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.ledger.track(
            self.dated(stream).withColumn("day", F.when(is_trip_record(), F.col("day")))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.ledger.revising(batch_df, batch_id) as revision:
            trips = self.dated(get_latest_records(revision.trip_events, self.limits))
            self.table.upsert(
                trips,
                batch_id,
                removing=revision.filed.select(self.table.keys).distinct(),
            )

    def result(self) -> DataFrame:
        """Return the current row for each trip."""
        return self.table.read()
