"""Parquet tables written in numbered batches, for jobs that must be safe to interrupt and rerun.

Each batch has its own directories and is committed when its write completes. Rewriting a batch overwrites only
those directories, so an at-least-once caller such as ``foreachBatch`` stores every row exactly once. A table must
have a single writer that assigns consecutive batch IDs.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rainfare.operators.columns import union_by_name
from rainfare.operators.keyed import top_row_per_key, anti_join_null_safe
from rainfare.sinks import folders
from rainfare.sinks.datasets import Dataset

BATCH_COLUMN = "batch"
DAY_COLUMN = "day"

# The latest change per key takes precedence. Within a batch, an upsert takes precedence over a delete.
_VERSION_COLUMNS = (BATCH_COLUMN, "_present")


class NothingWrittenError(FileNotFoundError):
    """Raised when a table is read before its first batch is committed."""


class BatchTable:
    """An append-only table partitioned by batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = f"{base_dir}/{name}"
        self._partition_by = partition_by
        self._schema = None

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order. Only the latest batch can be uncommitted."""
        dir_names = folders.list_matching_names(
            self.spark, self.path, f"{BATCH_COLUMN}=*"
        )
        batch_ids = sorted(int(name.partition("=")[2]) for name in dir_names)
        if batch_ids and not self._batch(batch_ids[-1]).exists():
            batch_ids.pop()
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a new batch or overwrite the latest one."""
        if self._batch(batch_id + 1).exists():
            raise ValueError(f"{self.path} already holds batches after {batch_id}")
        self._batch(batch_id).replace(df)
        self._schema = StructType([*df.schema, StructField(BATCH_COLUMN, LongType())])

    def add_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows whose keys are not in any committed batch, as the next batch. Keys must be non-null."""
        missing_df = (
            df.join(self.read(), list(keys), "left_anti").select(df.columns)
            if self.batches()
            else df
        )
        self.write(missing_df, self.next_batch())

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop(BATCH_COLUMN)

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        if not batch_ids:
            raise NothingWrittenError(f"nothing has been written to {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*(self._batch(batch_id).path for batch_id in batch_ids))

    def size_in_bytes(self, batch_ids: Sequence[int]) -> int:
        """Return the total file size of the given batches."""
        return sum(
            folders.size_in_bytes(self.spark, self._batch(batch_id).path)
            for batch_id in batch_ids
        )

    def _batch(self, batch_id: int) -> Dataset:
        return Dataset(
            self.spark, self.path, f"{BATCH_COLUMN}={batch_id}", self._partition_by
        )


class KeyedTable:
    """A merge-on-read table with one current row per key, updated by batches of upserts and deletes.

    A batch writes its changes without reading existing rows. Readers apply the changes to the latest snapshot. Every
    ``snapshot_every`` batches, the changes are compacted into a new snapshot, but only if they are larger than the
    current one. This bounds the total size of all snapshots at twice the size of the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ) -> None:
        self.keys = list(keys)
        self._changes = BatchTable(spark, f"{base_dir}/{name}", "changes")
        self._snapshots = BatchTable(spark, f"{base_dir}/{name}", "snapshots")
        self._snapshot_every = snapshot_every

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch, or 0 if there is none."""
        return self._changes.next_batch()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table state just prior to batch ``before``."""
        snapshot_ids, change_ids = self._parts(before)
        if not change_ids:
            return self._snapshots.read(snapshot_ids)
        changes = self._changes.read_numbered(change_ids)
        upserts = _present(
            changes
            if len(change_ids) == 1
            else top_row_per_key(changes, self.keys, _VERSION_COLUMNS)
        )
        if not snapshot_ids:
            return upserts
        return upserts.unionByName(
            anti_join_null_safe(self._snapshots.read(snapshot_ids), changes, self.keys)
        )

    def upsert(
        self, df: DataFrame, batch_id: int, removing: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, which must have unique keys. Delete the keys in ``removing`` that are not in ``df``."""
        if batch_id % self._snapshot_every == 0:
            snapshot_ids, change_ids = self._parts(before=batch_id)
            if self._changes.size_in_bytes(change_ids) > self._snapshots.size_in_bytes(
                snapshot_ids
            ):
                self._snapshots.write(self.read(before=batch_id), change_ids[-1])
        self._changes.write(_changes(df, removing, self.keys), batch_id)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID (in a list of at most one) and the IDs of later change batches."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches(before)
            if batch_id > max(snapshot_ids, default=-1)
        ]


class MergedTable(KeyedTable):
    """A ``KeyedTable`` that merges each upserted row with the current row for its key instead of replacing it.

    ``merge`` must reduce its input to one row per key with the same columns, and must be commutative and
    associative. It is applied on read and when taking snapshots, so the writer does not need to read existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 32,
    ) -> None:
        super().__init__(spark, base_dir, name, keys, snapshot_every)
        self._merge = merge

    def read(self, before: int | None = None) -> DataFrame:
        snapshot_ids, change_ids = self._parts(before)
        if len(snapshot_ids) + len(change_ids) < 2:
            return super().read(before)
        changes = _present(self._changes.read_numbered(change_ids))
        return self._merge(
            changes.unionByName(self._snapshots.read(snapshot_ids))
            if snapshot_ids
            else changes
        )

    def upsert(
        self, df: DataFrame, batch_id: int, removing: DataFrame | None = None
    ) -> None:
        """Merge ``df``, which must have unique keys, into the table. Deletes are not supported."""
        if removing is not None:
            raise ValueError("a merged table cannot remove keys")
        super().upsert(df, batch_id)


class DailyLog:
    """An append-only log partitioned by a non-null ``day`` column, for jobs that need a limited lookback.

    Reading specific days does not list or open any other partition. If a batch is interrupted while its partitions
    are being committed, rewriting the batch completes it.
    """

    def __init__(self, spark: SparkSession, base_dir: str, name: str) -> None:
        self._spark = spark
        self._days = Dataset(
            spark, f"{base_dir}/{name}", "days", partition_by=[DAY_COLUMN, BATCH_COLUMN]
        )
        self._columns = Dataset(spark, f"{base_dir}/{name}", "columns")

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self._columns.exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a new batch or rewrite the latest one."""
        batch_df = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        self._days.replace_partitions(batch_df)
        if not self.exists():
            self._columns.replace(batch_df.limit(0))

    def read(
        self, days: Iterable[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given days (see ``collect_distinct_days``) or all days, including the ``batch`` column.

        If ``before`` is set, only rows from earlier batches are returned.
        """
        if not self.exists():
            raise NothingWrittenError(f"nothing has been written to {self._days.path}")
        df, root = self._columns.read(), self._days.path
        requested_paths = (
            [root]
            if days is None
            else [f"{root}/{DAY_COLUMN}={day}" for day in sorted(days)]
        )
        if paths := [
            path for path in requested_paths if folders.exists(self._spark, path)
        ]:
            df = (
                self._spark.read.schema(df.schema)
                .option("basePath", root)
                .parquet(*paths)
            )
        return df if before is None else df.filter(F.col(BATCH_COLUMN) < before)


class DailyTable:
    """A ``DailyLog`` of upserts and deletes, with one current row per day and key."""

    def __init__(
        self, spark: SparkSession, base_dir: str, name: str, keys: Sequence[str]
    ) -> None:
        self.keys = [DAY_COLUMN, *keys]
        self._log = DailyLog(spark, base_dir, name)

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self._log.exists()

    def read(
        self, days: Iterable[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current rows for ``days`` (all by default), or their state just prior to batch ``before``."""
        return _present(
            top_row_per_key(self._log.read(days, before), self.keys, _VERSION_COLUMNS)
        )

    def upsert(
        self, df: DataFrame, batch_id: int, removing: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, which must be unique per day and key. Delete keys in ``removing`` that are not in ``df``."""
        self._log.append(_changes(df, removing, self.keys), batch_id)


def collect_distinct_days(df: DataFrame) -> set[str]:
    """Collect the distinct ``day`` values as strings. The result is small, with at most one entry per calendar day."""
    return {
        day
        for (day,) in df.select(DAY_COLUMN)
        .distinct()
        .select(F.col(DAY_COLUMN).cast("string"))
        .collect()
    }


def _changes(
    df: DataFrame, removing: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    tombstones = (
        []
        if removing is None
        else [removing.select(*keys, F.lit(False).alias("_present"))]
    )
    return union_by_name(df.withColumn("_present", F.lit(True)), *tombstones)


def _present(changes: DataFrame) -> DataFrame:
    return changes.filter("_present").drop(BATCH_COLUMN, "_present")
