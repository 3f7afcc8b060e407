"""Write one text file per row to any Hadoop-compatible file system."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.sinks import folders

MAX_FOLDERS = 256

# Spark's text writer appends a line separator to every value. Unlike LF, CRLF cannot merge with a trailing CR.
APPENDED_LINE_ENDING = "\r\n"


def write_text_files(df: DataFrame, column: str, output_dir: str) -> None:
    """Write each value of ``column`` as a UTF-8 file, across a bounded number of shards in a new directory.

    Files are numbered to avoid names that are too long or invalid for the file system. Use ``content_key`` to match
    files to their source rows. File contents are identical on every file system.
    """
    file_system, hadoop_path = folders.resolve_hadoop_path(df.sparkSession, output_dir)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{output_dir} exists already")
    uri = file_system.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file":
        _write_mounted(df, column, Path(uri.getPath()))
    else:
        _write_remote(df, column, output_dir)


def content_key(column: str, written: bool) -> Column:
    """Return a SHA-256 digest that is equal for a source value and its file's full content (``written=True``)."""
    return F.sha2(
        column if written else F.concat(column, F.lit(APPENDED_LINE_ENDING)), 256
    ).alias("content_key")


def _write_mounted(df: DataFrame, column: str, output_dir: Path) -> None:
    """Write files directly from tasks, since Hadoop spawns two shell commands per file without its native library."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, file_count = TaskContext.get(), 0
        # Readers skip the staging directory, so failed or repeated task attempts expose no partial or duplicate files.
        staging_dir = output_dir / f"_draft-{task.taskAttemptId()}"
        shard_dir = output_dir / f"shard={task.partitionId()}"
        for content in (
            value.as_py() for batch in batches for value in batch.column(0)
        ):
            if not file_count:
                staging_dir.mkdir()
            (staging_dir / f"{file_count}.txt").write_bytes(
                (content or b"") + APPENDED_LINE_ENDING.encode()
            )
            file_count += 1
        if file_count:
            try:
                staging_dir.rename(shard_dir)
            except OSError:
                if not shard_dir.is_dir():
                    raise
        return iter(())

    output_dir.mkdir(parents=True)
    df.select(F.col(column).cast("binary")).coalesce(MAX_FOLDERS).mapInArrow(
        write_shard, "nothing int"
    ).collect()


def _write_remote(df: DataFrame, column: str, output_dir: str) -> None:
    (
        df.select(column, (F.spark_partition_id() % MAX_FOLDERS).alias("shard"))
        .write.partitionBy("shard")
        .option("maxRecordsPerFile", 1)
        # Tasks commit their files directly to the destination. The directory is new, so no reader sees partial output.
        .option("mapreduce.fileoutputcommitter.algorithm.version", 2)
        .text(output_dir, compression="none", lineSep=APPENDED_LINE_ENDING)
    )
