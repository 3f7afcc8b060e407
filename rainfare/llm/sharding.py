"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. The concatenated buckets form a uniform permutation, which is split into equal-sized shards.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainfare.llm.arrays import mix64, find_run_offsets
from rainfare.llm.batches import Batches, map_batches, rebatch_by_key
from rainfare.llm.tables import (
    find_duplicate_hashes,
    store,
    text_or_empty,
    flatten_doc_struct,
    rehash_duplicates,
    with_start_positions,
)
from rainfare.operators.columns import union_by_name

_ID_BYTES = 8


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text plus its id."""
    return F.octet_length(text_or_empty()).cast("long") + _ID_BYTES


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 * 2**20,
    max_tasks: int = 100_000,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based. Shard sizes differ by at most one row.

    The order depends only on the ids, texts and arguments, not on partitioning or task retries. Duplicate texts and
    duplicate rows are shuffled like any others, and each gets its own slot. Null ids and null, empty or very long texts
    are treated as ordinary records. Empty input gives empty output. Existing ``shard`` or ``slot`` columns are
    replaced. There is one task per bucket up to ``max_tasks``; beyond that, each task processes consecutive buckets.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be at least 1")
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    sizes = store(docs.select(row_hash, record_size().alias("size")))
    duplicate_hashes = find_duplicate_hashes(sizes)
    hashed_docs = rehash_duplicates(
        docs.select(row_hash, F.struct("*").alias("doc")), duplicate_hashes
    )
    num_rows, total_bytes = sizes.agg(F.count("*"), F.sum("size")).first()
    num_buckets = max(shards, math.ceil((total_bytes or 0) / bucket_bytes))
    bucket = F.pmod("draw", F.lit(num_buckets)).alias("bucket")

    # Each bucket begins with a header row holding its start position in the permutation.
    headers = with_start_positions(
        rehash_duplicates(sizes, duplicate_hashes).groupBy(bucket).count(),
        "bucket",
        "count",
    ).drop("count")
    records = union_by_name(hashed_docs.select("*", bucket), headers)
    num_tasks = min(num_buckets, max_tasks)
    partitioned = records.repartitionById(
        num_tasks, F.expr(f"int(bucket * {num_tasks} div {num_buckets})")
    )
    schema = (
        StructType([records.schema["doc"]]).add("shard", "integer").add("slot", "long")
    )
    sorted_records = partitioned.sortWithinPartitions("bucket", "draw")
    sharded = map_batches(
        sorted_records,
        _shuffle_buckets,
        schema,
        seed=seed,
        rows=num_rows,
        shards=shards,
    )
    return flatten_doc_struct(sharded, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, **options: int) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to a new directory, partitioned by shard, and read it back."""
    sharded = shuffle_into_shards(docs, shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(count: int, seed: int, stream: int) -> list[int]:
    """Return a uniform permutation of ``range(count)``, deterministic for a given seed and stream id."""
    rng_state = mix64(mix64(np.array([seed], np.int64)) + np.uint64(stream))
    bounds = np.arange(1, count + 1, dtype=np.uint64)
    swap_indices = (mix64(rng_state + bounds) % bounds).tolist()
    order = list(range(count))
    for i in range(count - 1, 0, -1):
        order[i], order[swap_indices[i]] = order[swap_indices[i]], order[i]
    return order


def _shuffle_buckets(batches: Batches, seed: int, rows: int, shards: int) -> Batches:
    for table in rebatch_by_key(batches, "bucket"):
        docs = table["doc"].combine_chunks()
        for header_row, end in pairwise(find_run_offsets(table["bucket"].to_numpy())):
            order = np.array(
                fisher_yates(
                    end - header_row - 1, seed, table["bucket"][header_row].as_py()
                )
            )
            position = table["position"][header_row].as_py() + np.arange(len(order))
            shard = position * shards // rows
            slot = position - (shard * rows + shards - 1) // shards
            yield pa.record_batch(
                {
                    "doc": docs.take(header_row + 1 + order),
                    "shard": shard.astype(np.int32),
                    "slot": slot,
                }
            )
