import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from rainfare.llm.queries import shuffled_shards
from rainfare.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from rainfare.session import scoped_settings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_stored_documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_query_assigns_each_document_exactly_once(spark, medium):
    result_df = shuffled_shards(spark, medium.folder)

    texts = [(doc_id, text.encode()) for doc_id, text in read_stored_documents(medium)]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(result_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(collect_rows(result_df, "shard", "slot"), 24)


def test_every_permutation_is_equally_likely():
    counts = Counter(
        tuple(fisher_yates(4, seed=3, stream=stream)) for stream in range(12_000)
    )

    assert len(counts) == 24
    assert all(420 < count < 580 for count in counts.values())


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = documents(
        spark,
        [(doc_id, "a copy" if doc_id % 3 else str(doc_id)) for doc_id in range(3000)],
    )

    def get_shuffled_ids(df, seed, tasks=8):
        sharded_df = shuffle_into_shards(df, 5, seed, bucket_bytes=8, max_tasks=tasks)
        return [
            doc_id
            for _, _, doc_id in sorted(
                collect_rows(sharded_df, "shard", "slot", "doc_id")
            )
        ]

    baseline = get_shuffled_ids(docs, 1)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert get_shuffled_ids(docs.repartition(7), 1, tasks=2) == baseline
    assert (
        abs(
            np.corrcoef([baseline, get_shuffled_ids(docs, 2), range(3000)])[0, 1:]
        ).max()
        < 0.08
    )


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    rows = [(doc_id, "text") if doc_id % 3 else (None, None) for doc_id in range(3000)]
    docs = documents(spark, rows)

    sharded_rows = collect_rows(
        shuffle_into_shards(docs, 5, bucket_bytes=400, max_tasks=8)
    )

    assert_same_rows([row[:2] for row in sharded_rows], rows)
    assert_balanced_and_contiguous([row[2:] for row in sharded_rows], 5)
    duplicates_per_shard = Counter(
        shard for doc_id, _, shard, _ in sharded_rows if doc_id is None
    )
    assert all(160 < duplicates_per_shard[shard] < 240 for shard in range(5))
    assert_same_rows(
        shuffle_into_shards(docs.repartition(7), 5, bucket_bytes=400, max_tasks=3),
        sharded_rows,
    )


@pytest.mark.parametrize("shards", [1, 4, 50])
def test_assigns_slots_to_edge_case_rows_and_preserves_extra_columns(spark, shards):
    result_df = shuffle_into_shards(
        with_colliding_columns(documents(spark, edge_case_rows())), shards
    )

    assert_same_rows(
        result_df.select("doc_id", "text", "bucket"),
        [(*row, "extra") for row in edge_case_rows()],
    )
    assert_balanced_and_contiguous(collect_rows(result_df, "shard", "slot"), shards)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        documents(spark, [(doc_id, "text") for doc_id in range(200)]),
        f"{tmp_path}/out",
        2,
    )

    slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in sorted(tmp_path.glob("out/shard=1/*.parquet"))
    ]
    assert sum(slots, []) == list(range(100))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/out", 3).count() == 0
