"""Shared storage for intermediate results that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row, SparkSession

from rainfare.sinks import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_working_folder(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, under the folder that ``spark.checkpoint.dir`` names.

    Lazy results keep reading from it, so it is left to the retention rule of that folder. Only a session that
    runs in one process may do without the setting.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = _local_temp_folder()
    return f"{shared_dir.rstrip('/')}/rainfare-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="rainfare-")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss. Unlike ``checkpoint()``, it gives the optimizer accurate size
    statistics and supports column pruning.
    """
    path = new_working_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and return the result with a row of aggregate metrics computed over it."""
    materialized = materialize(rows)
    return (
        materialized,
        materialized.agg(*(expr.alias(name) for name, expr in metrics.items())).first(),
    )


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            file_system, hadoop_path = folders.resolve_hadoop_path(
                df.sparkSession, path
            )
            file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block and unpersist on exit, even after an error."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
