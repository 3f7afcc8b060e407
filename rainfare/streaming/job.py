"""Base class for streaming jobs with a Parquet input directory (the inbox), a checkpoint and per-batch table writes.

No job sets a watermark. Vehicles resend buffered events days late and their clocks can jump by years, so a watermark
would drop valid rows. Per-key state is small and stored in RocksDB. Each batch reads only the state for its own keys
and the stored days it affects, so its cost does not grow with the stream's history.
"""

import math
from abc import ABC, abstractmethod
from contextlib import AbstractContextManager
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainfare.operators.batches import split_by_position
from rainfare.session import scoped_settings
from rainfare.sinks import folders
from rainfare.sinks.workspace import new_working_folder
from rainfare.sources.catalog import SCHEMAS, read_table

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    # Tracking the row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}
_MEGABYTE = 2**20
_BYTES_PER_CORE = 512 * _MEGABYTE
_UNBOUNDED_DAYS = 36_500


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``output_dir``.

    Spark reprocesses a micro-batch if the query stopped while writing it. Writes are keyed by batch ID, which makes
    them idempotent.
    """

    source_table: ClassVar[str] = "fleet_events"
    static_tables: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"
    batch_bytes_per_core: ClassVar[int] = _BYTES_PER_CORE

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    @classmethod
    def from_data_folder(
        cls, spark: SparkSession, data_dir: str, output_dir: str
    ) -> Self:
        """Create the job with its default policy, reading its ``static_tables`` from ``data_dir``."""
        return cls(
            spark,
            output_dir,
            **{
                table: read_table(spark, data_dir, table) for table in cls.static_tables
            },
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally. By default, return the stream unchanged."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def arrival_position(self) -> Column:
        """Return an integer column that orders source rows by arrival."""
        return F.col("delivery_id")

    def start(
        self, inbox: str, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Trigger at interval ``every`` if set, or process the available files and stop."""
        writer = (
            self.transform(self.arriving(self.source_table, inbox, files_per_batch))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with scoped_settings(self.spark, _STATE_SETTINGS):
            return writer.start()

    def arriving(
        self, table: str, inbox: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream inbox files of any age, limiting each batch to ``files_per_batch`` or a few splits per core."""
        limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": self._batch_bytes}
        )
        reader = self.spark.readStream.schema(SCHEMAS[table]).options(
            maxFileAge=f"{_UNBOUNDED_DAYS}d", **limit
        )
        return reader.parquet(inbox)

    def read_files(self, path: str) -> DataFrame:
        """Read an archive or inbox as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[self.source_table]).parquet(path)

    def replay(self, archive_path: str, batches: int = 2) -> str:
        """Replay a Parquet archive through a new job in at least ``batches`` micro-batches and return the inbox path.

        The archive is streamed in place. Spark never splits a file across batches, so an archive with too few files
        is first split into chunks in arrival order.
        """
        inbox = archive_path
        archive = self.read_files(archive_path)
        if len(archive.inputFiles()) < max(batches, 2):
            inbox = new_working_folder(self.spark, "inbox")
            for chunk in split_by_position(archive, self.arrival_position(), batches):
                chunk.write.mode("append").parquet(inbox)
        with self.sized_for(archive_path):
            self.replay_inbox(inbox, batches)
        return inbox

    def replay_inbox(self, inbox: str, batches: int) -> None:
        """Process a fully populated inbox, stopping after the first batch and resuming from the checkpoint."""
        batches = max(
            batches, folders.size_in_bytes(self.spark, inbox) / self._batch_bytes
        )
        files_per_batch = math.ceil(len(self.read_files(inbox).inputFiles()) / batches)
        initial_query = self.start(inbox, f"{_UNBOUNDED_DAYS} days", files_per_batch)
        try:
            while (
                not initial_query.awaitTermination(0.05)
                and not initial_query.lastProgress
            ):
                pass
        finally:
            initial_query.stop()
        self.start(inbox, files_per_batch=files_per_batch).awaitTermination()

    def sized_for(self, archive_path: str) -> AbstractContextManager:
        """Return a context manager that scales the number of state partitions to the archive's size.

        This only affects a query's first start; after that, the partition count is fixed by the checkpoint.
        """
        input_bytes = folders.size_in_bytes(self.spark, archive_path)
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(input_bytes / _MEGABYTE),
        )
        num_partitions = max(1, parallelism, math.ceil(input_bytes / _BYTES_PER_CORE))
        return scoped_settings(
            self.spark, {"spark.sql.shuffle.partitions": num_partitions}
        )

    @property
    def _batch_bytes(self) -> int:
        return self.batch_bytes_per_core * self.spark.sparkContext.defaultParallelism
