"""Detect benchmark items in training documents, including reworded or edited copies.

Uses seed-and-extend matching. Seeds are the items' word n-grams, with no document frequency cutoff. A corpus scan looks
them up in an index of the items, and Smith-Waterman alignment scores the surrounding passages, skipping those with too
little word overlap to reach the required score. This never shuffles the corpus: a large benchmark is indexed in chunks
of bounded size, with one scan per chunk. Words are lowercased alphanumeric runs, so case and punctuation are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rainfare.llm.alignment import MATCH, align
from rainfare.llm.arrays import hash_spans, find_true_spans
from rainfare.llm.batches import (
    Batches,
    iter_chunks,
    flatten_lists,
    normalize_characters,
    to_list_array,
    map_batches,
)
from rainfare.llm.seed_index import SeedIndex
from rainfare.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    join_on_document_key,
    document_key,
    valid_utf8_text,
    store,
    flatten_doc_struct,
)
from rainfare.sinks.workspace import drop_materialized

# Approximate number of words per benchmark chunk, which gives an index of about 60 MB.
_PART_WORDS = 2**20

_PASSAGE_CACHE_SIZE = 4096
_LEAKS_PER_BATCH = 4096

_LEAKS_TYPE = "array<struct<item_id: long, score: long, similarity: double, start: long, end: long>>"
_ALIGNMENT_SCHEMA = pa.schema(
    {"id": pa.int64(), "variant": pa.int32()}
    | dict.fromkeys(["item", "item_id", "words", "score", "start", "end"], pa.int64())
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting a leaked benchmark item.

    An alignment must score at least as high as an exact match of the fraction ``share`` of the item's words. That
    length is capped at ``always_words``, and is below ``min_words`` only if it covers the whole item. Any match of
    ``seed_words`` consecutive words of the item is a candidate, so each document's result is independent of the others.
    An item shorter than ``seed_words`` is used as a single seed.
    """

    share: float = 0.5
    min_words: int = 8
    always_words: int = 13
    seed_words: int = 3

    def required_score(self, num_words: int) -> float:
        """Return the minimum alignment score for an item with ``num_words`` words."""
        return MATCH * min(
            max(self.share * num_words, min(num_words, self.min_words)),
            self.always_words,
        )


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) found anywhere in each text.

    Each leak has the item id, the best alignment's ``score``, that score normalized to a ``similarity`` from 0 to 1,
    and its ``start`` and ``end`` in code points. Leaks are sorted by descending similarity, then by item id. Ties
    between alignments are broken by the earliest start.

    Null and empty texts have no leaks, and items with no words never match. Benchmark items are deduplicated;
    duplicate document rows and rows with null ids each get a result. Empty input gives empty output, and an empty
    benchmark gives no leaks. Other columns pass through, but an existing ``leaks`` column is overwritten.
    """
    leaks = F.coalesce("leaks", F.array().cast(_LEAKS_TYPE))
    return flatten_doc_struct(
        join_on_document_key(docs, _find_leaks(docs, benchmark, rule)), leaks=leaks
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows in which ``with_leaks`` finds a leak, leaving the rest unchanged."""
    return join_on_document_key(
        docs, _find_leaks(docs, benchmark, rule), "anti"
    ).select("doc.*")


def _find_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    key_cols = [
        F.xxhash64("item_id", "text").alias("item"),
        F.col("item_id").cast("long"),
    ]
    schema = "item long, item_id long, words array<long>"
    tokenized = map_batches(
        benchmark.select(*key_cols, valid_utf8_text()).distinct(),
        _tokenize_items,
        schema,
    )
    items = store(tokenized.where("size(words) > 0"))
    num_chunks = math.ceil(
        (items.agg(F.sum(F.size("words"))).first()[0] or 1) / _PART_WORDS
    )

    texts = docs.select(*document_key(), valid_utf8_text())
    chunk_id = F.pmod("item", F.lit(num_chunks))
    alignments = [
        _align_benchmark_chunk(texts, items.where(chunk_id == i).toArrow(), rule)
        for i in range(num_chunks)
    ]
    leaks = store(
        _select_best_alignments(reduce(lambda acc, df: acc.union(df), alignments))
    )
    drop_materialized(items, *alignments)
    return leaks


def _align_benchmark_chunk(
    texts: DataFrame, items: pa.Table, rule: LeakRule
) -> DataFrame:
    """Return a materialized DataFrame of the alignments of ``items`` that meet the score threshold."""
    spark = texts.sparkSession
    schema = from_arrow_schema(_ALIGNMENT_SCHEMA)
    if not len(items):
        return store(spark.createDataFrame([], schema))
    words, offsets = flatten_lists(items["words"])
    index = SeedIndex(
        words.view(np.uint64), offsets, rule.seed_words, rule.required_score
    )
    broadcast_index = spark.sparkContext.broadcast(
        (index, items.drop_columns("words").to_pydict())
    )
    alignments = store(map_batches(texts, _align_items, schema, part=broadcast_index))
    broadcast_index.destroy()
    return alignments


def _select_best_alignments(alignments: DataFrame) -> DataFrame:
    leak = F.expr(
        f"struct(item_id, score, score / ({MATCH} * words) AS similarity, start, end)"
    )
    best = alignments.groupBy(*DOCUMENT_KEY_COLUMNS, "item").agg(
        F.min_by(leak, F.expr("struct(-score, start)")).alias("leak")
    )
    sort_key = F.expr("struct(-leak.similarity, leak.item_id IS NULL, leak)")
    return best.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(sort_key))["leak"].alias("leaks")
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts, returning word hashes, per-text offsets, and each word's start and end within its text."""
    codes, offsets = normalize_characters(texts, digits=True)
    starts, ends, word_offsets = find_true_spans(codes != 0, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(word_offsets))
    return (
        hash_spans(codes, starts, ends),
        word_offsets,
        starts - text_starts,
        ends - text_starts,
    )


def _tokenize_items(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        words, offsets, _, _ = _words(chunk["text"])
        yield chunk.drop_columns("text").append_column(
            "words", to_list_array(words.view(np.int64), offsets)
        )


def _align_items(batches: Batches, part: Broadcast) -> Batches:
    for alignments in batched(_iter_alignments(batches, *part.value), _LEAKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(alignments), _ALIGNMENT_SCHEMA)


def _iter_alignments(
    batches: Batches, index: SeedIndex, item_keys: dict[str, list]
) -> Iterator[dict]:
    """Yield alignments that meet the score threshold. A per-task LRU cache avoids realigning duplicate passages."""

    @lru_cache(_PASSAGE_CACHE_SIZE)
    def align_cached(item: int, passage: bytes) -> tuple[int, int, int]:
        return align(index.words_of(item), np.frombuffer(passage, np.uint64))

    for chunk in iter_chunks(batches):
        words, offsets, starts, ends = _words(chunk["text"])
        for item, passage_start, passage_end in index.passages(words, offsets):
            score, start, end = align_cached(
                item, words[passage_start:passage_end].tobytes()
            )
            if score >= index.required[item]:
                row = np.searchsorted(offsets, passage_start, "right") - 1
                yield (
                    {name: chunk[name][row].as_py() for name in DOCUMENT_KEY_COLUMNS}
                    | {name: values[item] for name, values in item_keys.items()}
                    | {"words": len(index.words_of(item)), "score": score}
                    | {
                        "start": starts[passage_start + start],
                        "end": ends[passage_start + end - 1],
                    }
                )
