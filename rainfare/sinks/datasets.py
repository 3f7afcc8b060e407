"""Plain Parquet datasets that support append, full overwrite and dynamic partition overwrite."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rainfare.sinks import folders
from rainfare.sinks.workspace import materialize, drop_materialized

MAX_ROWS_PER_FILE = 5_000_000


class Dataset:
    """A Parquet dataset at ``<base_dir>/<name>``. Nothing else in ``base_dir`` is modified."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        partition_by: Sequence[str] = (),
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> None:
        self.spark = spark
        self.path = f"{base_dir}/{name}"
        self._partition_by = list(partition_by)
        self._max_rows_per_file = max_rows_per_file
        self._schema = None

    def exists(self) -> bool:
        """Return whether a write of the whole dataset has completed, based on its ``_SUCCESS`` marker."""
        return folders.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the dataset, using the schema of this instance's last write, if any."""
        if self._schema is None:
            return self.spark.read.parquet(self.path)
        return (
            self.spark.read.schema(self._schema)
            .parquet(self.path)
            .select(*self._schema.names)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole dataset with ``df``, even if it is empty.

        Existing data is not modified until all new rows have been staged in the working directory.
        """
        if not self.exists():
            self._write(df, "overwrite", "static")
            return
        staged_df = materialize(df)
        self._write(staged_df, "overwrite", "static")
        drop_materialized(staged_df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self._write(df, "append", "static")

    def replace_partitions(self, df: DataFrame, covering: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving the files of other partitions unchanged.

        In a date-partitioned dataset, partitions for the dates in ``covering`` are cleared if ``df`` has no rows there.
        """
        if not self._partition_by:
            raise ValueError(f"{self.path} has no partitions")
        partitions = [
            Dataset(self.spark, self.path, f"{self._partition_by[0]}={day}")
            for day in covering
        ]
        files_before = [partition._file_names() for partition in partitions]
        self._write(df, "overwrite", "dynamic")
        for partition, old_files in zip(partitions, files_before, strict=True):
            if old_files and old_files == partition._file_names():
                partition.replace(df.drop(*self._partition_by).limit(0))

    def _file_names(self) -> set[str]:
        return set(folders.list_matching_names(self.spark, self.path, "*.parquet"))

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str) -> None:
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        output_df = (
            df.hint("rebalance", *self._partition_by) if self._partition_by else df
        )
        (
            output_df.write.mode(mode)
            .option("partitionOverwriteMode", overwrite_mode)
            .option("maxRecordsPerFile", self._max_rows_per_file)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self.path, partitionBy=self._partition_by or None)
        )
        self._schema = df.schema
