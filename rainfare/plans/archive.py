"""Raw event archive, partitioned by arrival date and compacted into a query-optimized layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions import clock
from rainfare.operators.gates import require_no_rows, require_same_rows
from rainfare.sinks.datasets import MAX_ROWS_PER_FILE, Dataset

UNKNOWN_REGION = "unknown"
_PARTITION_COLUMNS = ["gateway_region", "event_date"]


class EventArchive:
    """Archive of every delivery in the fleet event log, without validation or event deduplication."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> None:
        self.arrivals = Dataset(
            spark, output_dir, "events_by_arrival", ["arrival_date"]
        )
        self.compacted = Dataset(
            spark, output_dir, "events_by_region", _PARTITION_COLUMNS, max_rows_per_file
        )

    def archive(self, deliveries: DataFrame) -> None:
        """Append new deliveries, partitioned by UTC arrival date, and verify that none are missing.

        Writes are append-only and idempotent: a day can arrive in any number of batches, and replays add no rows.
        """
        incoming = deliveries.withColumn("arrival_date", clock.utc_date("ingested_at"))
        days = [
            day
            for (day,) in incoming.select(F.unix_date("arrival_date"))
            .distinct()
            .collect()
        ]

        def find_missing() -> DataFrame:
            existing = self.arrivals.read().filter(
                F.unix_date("arrival_date").isin(days)
            )
            return incoming.join(existing, "delivery_id", "left_anti").select(
                incoming.columns
            )

        # Write an empty DataFrame first so that a new archive has a schema for the anti join.
        self.arrivals.append(incoming.limit(0))
        self.arrivals.append(find_missing())
        require_no_rows(
            find_missing().select("delivery_id"),
            "rows_differ",
            "the archive lacks deliveries",
        )

    def compact(self, cities: DataFrame) -> None:
        """Rewrite the archive partitioned by region and UTC event date, and verify that no rows were lost or added.

        Small partitions become a single file. Large ones are split across tasks and files of bounded size.
        """
        arrivals = self.arrivals.read()
        enriched = (
            arrivals.join(cities.select("city", "gateway_region"), "city", "left")
            .fillna({"gateway_region": UNKNOWN_REGION})
            .withColumn("event_date", clock.utc_date("event_time"))
        )
        self.compacted.replace(enriched.select(*arrivals.columns, *_PARTITION_COLUMNS))
        require_same_rows(arrivals, self.compacted.read(), "the compacted archive")

    def inventory(self) -> DataFrame:
        """Return row, distinct event and file counts and the latest ingestion time per compacted partition."""
        return (
            self.compacted.read()
            .select(
                *_PARTITION_COLUMNS, "event_id", "ingested_at", "_metadata.file_name"
            )
            # Empty partition values are read back as null. Null regions are never written, so restore the empty string.
            .fillna({"gateway_region": ""})
            .groupBy(*_PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("event_id").alias("event_count"),
                F.max("ingested_at").alias("last_ingested_at"),
                F.count_distinct("file_name").alias("file_count"),
            )
        )
