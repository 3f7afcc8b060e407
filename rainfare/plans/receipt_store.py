"""The receipt store and its outbox of delivery tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.fleet.receipts import build_due_receipts
from rainfare.sinks.tables import BatchTable


class ReceiptStore:
    """An append-only receipt store with one delivery task for each receipt it issues.

    Both steps of a run derive the missing rows from stored state, so runs are idempotent. If a run is
    interrupted between the steps, the next run completes it.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.receipts = BatchTable(spark, output_dir, "receipts")
        self.outbox = BatchTable(spark, output_dir, "receipt_outbox")

    def start_from(self, existing_receipts: DataFrame) -> None:
        """Seed the store unless it is already initialized. Seeded receipts get no idempotency key or delivery task."""
        if not self.receipts.batches():
            self.receipts.write(
                existing_receipts.withColumn(
                    "idempotency_key", F.lit(None).cast("string")
                ),
                0,
            )

    def issue(self, trips: DataFrame) -> None:
        """Issue the receipts due for valid trips, then enqueue any missing delivery tasks."""
        self.add_receipts(trips)
        self.add_tasks()

    def add_receipts(self, trips: DataFrame) -> None:
        """Append the receipts due for ``trips`` (the first step of ``issue``)."""
        stored_receipts = self.receipts.read()
        due_receipts = build_due_receipts(trips, stored_receipts).withColumn(
            "created_at", F.current_timestamp()
        )
        self.receipts.write(
            due_receipts.to(stored_receipts.schema), self.receipts.next_batch()
        )

    def add_tasks(self) -> None:
        """Enqueue a delivery task for each issued receipt that has none (the second step of ``issue``)."""
        issued_receipts = self.receipts.read().filter("idempotency_key IS NOT NULL")
        tasks = issued_receipts.select(
            "idempotency_key", "trip_id", "receipt_version", "created_at"
        )
        self.outbox.add_missing(tasks, ["idempotency_key"])
