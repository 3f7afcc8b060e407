"""Tests for dataset and table sinks, covering retries, deletes, snapshots and partial write failures."""

import random
import threading
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rainfare.session import run_concurrently, scoped_settings
from rainfare.sinks.datasets import Dataset
from rainfare.sinks.tables import (
    BatchTable,
    DailyTable,
    KeyedTable,
    MergedTable,
    NothingWrittenError,
)
from rainfare.sinks.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    drop_materialized,
    new_working_folder,
)
from tests.support import assert_same_rows, list_parquet_files, make_df, collect_values


def test_replace_partitions_leaves_other_partitions_untouched(spark, tmp_path):
    dataset = Dataset(
        spark, str(tmp_path), "days", partition_by=["day"], max_rows_per_file=2
    )
    dataset.replace(
        make_df(
            spark, "n int, day string", [(1, "01"), (2, "01"), (3, "01"), (4, "02")]
        )
    )
    first_day_files = list_parquet_files(tmp_path / "days" / "day=01")

    dataset.replace_partitions(make_df(spark, "n int, day string", [(5, "02")]))

    assert_same_rows(dataset.read(), [(1, "01"), (2, "01"), (3, "01"), (5, "02")])
    assert list_parquet_files(tmp_path / "days" / "day=01") == first_day_files
    assert len(first_day_files) == 2


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "log")
    with pytest.raises(NothingWrittenError):
        table.read()
    table.write(spark.range(2), 0)
    with pytest.raises(Exception, match="lost halfway"):
        table.write(
            spark.range(9).filter("assert_true(id < 8, 'lost halfway') IS NULL"), 1
        )

    reopened = BatchTable(spark, str(tmp_path), "log")
    assert reopened.next_batch() == 1
    assert reopened.read().count() == 2

    reopened.write(spark.range(5, 7), 1)
    reopened.write(spark.range(5, 7), 1)
    assert sorted(collect_values(reopened.read(), "id")) == [0, 1, 5, 6]
    with pytest.raises(ValueError, match="already holds batches after 0"):
        reopened.write(spark.range(1), 0)


def test_failed_replace_preserves_existing_data(spark, tmp_path):
    Dataset(spark, str(tmp_path), "report").replace(spark.range(2))

    failing_df = spark.range(9).filter("assert_true(id < 8, 'lost halfway') IS NULL")
    with pytest.raises(Exception, match="lost halfway"):
        Dataset(spark, str(tmp_path), "report").replace(failing_df)

    assert sorted(
        collect_values(Dataset(spark, str(tmp_path), "report").read(), "id")
    ) == [0, 1]


@pytest.mark.parametrize("kind", ["keyed", "daily"])
def test_table_matches_dict_model_across_upserts_deletes_and_retries(
    spark, tmp_path, kind
):
    rng, model, schema = random.Random(6), {}, "day date, k int, batch_of int"
    keys = [(date(2024, 1, day), k) for day in (1, 2) for k in (None, 1, 2, 3)]

    for batch_id in range(6):
        keyed_table = KeyedTable(
            spark, str(tmp_path), "current", ["day", "k"], snapshot_every=2
        )
        table = (
            keyed_table
            if kind == "keyed"
            else DailyTable(spark, str(tmp_path), "current", ["k"])
        )
        updates, deleted_keys = [
            (*key, batch_id) for key in rng.sample(keys, 4)
        ], rng.sample(keys, 4)
        for _ in range(1 + batch_id % 2):
            table.upsert(
                make_df(spark, schema, updates),
                batch_id,
                make_df(spark, "day date, k int", deleted_keys),
            )
        previous_rows = list(model.values())
        model = {key: row for key, row in model.items() if key not in deleted_keys} | {
            row[:2]: row for row in updates
        }

        assert_same_rows(table.read(), list(model.values()))
    assert_same_rows(table.read(before=5), previous_rows)


def test_large_snapshot_is_not_rewritten_for_small_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "current", ["id"], snapshot_every=2)

    for batch_id in range(7):
        table.upsert(
            spark.range(1 if batch_id else 50_000).selectExpr(
                "id", "md5(string(id)) AS value"
            ),
            batch_id,
        )

    assert [
        folder.name for folder in (tmp_path / "current" / "snapshots").iterdir()
    ] == ["batch=1"]


def test_merged_table_applies_each_batch_once_across_snapshots_and_retries(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    for batch_id in range(5):
        table = MergedTable(
            spark, str(tmp_path), "totals", ["k"], sum_by_key, snapshot_every=2
        )
        updates_df = make_df(spark, "k int, n bigint", [(None, 1), (batch_id, 7)])
        for _ in range(2 - batch_id % 2):
            table.upsert(updates_df, batch_id)

        assert_same_rows(
            table.read(), [(None, batch_id + 1), *((k, 7) for k in range(batch_id + 1))]
        )

    assert list_parquet_files(tmp_path / "totals" / "snapshots")
    assert_same_rows(table.read(before=2), [(None, 2), (0, 7), (1, 7)])
    with pytest.raises(ValueError, match="cannot remove"):
        table.upsert(updates_df, 5, removing=updates_df)


def test_daily_table_read_prunes_partitions(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "current", ["id"])
    table.upsert(
        spark.range(3).selectExpr("id", "DATE '2024-01-01' + int(id) AS day"), 0
    )

    pruned_df = table.read(["2024-01-02", "1999-01-01"])

    assert collect_values(pruned_df, "id") == [1]
    assert len(pruned_df.inputFiles()) == 1
    assert table.read([]).collect() == []


def test_drop_materialized_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(spark.range(3, numPartitions=1))
    [file] = materialized_df.inputFiles()

    drop_materialized(source_df, materialized_df)

    assert list_parquet_files(tmp_path) and not Path(urlparse(file).path).exists()


def test_local_mode_needs_no_shared_folder_and_leaves_spark_context_unchanged():
    context = SimpleNamespace(
        master="local[2]", applicationId="app", getCheckpointDir=lambda: None
    )

    assert "rainfare-app" in new_working_folder(
        SimpleNamespace(sparkContext=context, conf={}), "step"
    )


def test_materialize_writes_to_configured_shared_folder(spark):
    [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()

    assert spark.conf.get(SHARED_FOLDER_SETTING) in file


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        new_working_folder(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_scoped_settings_are_restored_after_an_error(spark):
    with pytest.raises(KeyError), scoped_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "made.up": "on"}
    ):
        raise KeyError

    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("made.up", None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    barrier = threading.Barrier(2, timeout=60)
    results = []

    def sum_ids():
        barrier.wait()
        results.append(spark.range(5).agg(F.sum("id")).first()[0])

    def fail():
        barrier.wait()
        raise KeyError

    with pytest.raises(KeyError):
        run_concurrently(spark, fail, sum_ids)
    assert results == [10]
