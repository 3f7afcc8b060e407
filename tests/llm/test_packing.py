import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rainfare.llm.arrays import lengths_to_offsets
from rainfare.llm.packing import ShardIndex, pack_by_retrieval
from rainfare.llm.queries import packed_sequences
from rainfare.llm.tokenizer import Vocabulary, encoder_for
from rainfare.session import scoped_settings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_stored_documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

TOKENIZER_FILE = "word_bpe_49k.json"
TOPICS = [
    "rain cloud wind storm snow",
    "fare meter cab ride tip",
    "bread milk salt rice tea",
    "cat dog fox owl bee",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def sum_contiguous_lengths(segments: list[tuple]) -> dict:
    """Sum ``(key, start, length)`` segment lengths per key, asserting that the segments are contiguous from 0."""
    totals = defaultdict(int)
    for key, start, length in sorted(segments):
        assert start == totals[key] and length > 0
        totals[key] += length
    return totals


def test_query_packs_every_token_once_with_little_padding(spark, medium, ids_of):
    tokens_by_doc = {
        doc_id: ids_of(text) for doc_id, text in read_stored_documents(medium)
    }

    segments = packed_sequences(spark, medium.folder).collect()

    assert sum_contiguous_lengths([segment[:3] for segment in segments]) == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in segments:
        assert (checksum, doc_tokens) == (
            zlib.crc32(tokens_by_doc[doc_id][start : start + length]),
            len(tokens_by_doc[doc_id]),
        )
    lengths = sum_contiguous_lengths(
        [(segment.sequence_id, segment.offset, segment.length) for segment in segments]
    ).values()
    assert max(lengths) == 2048
    assert sum(lengths) / (2048 * len(lengths)) > 0.995


def test_scores_match_bm25_formula():
    docs = [[1, 2, 2, 3], [2, 3, 3, 3, 4, 5], [6], [1, 1, 7]]
    idf = np.array(
        [math.log(1 + (4 - n + 0.5) / (n + 0.5)) for n in (0, 2, 2, 2, 1, 1, 1, 1)]
    )

    index = ShardIndex(
        np.array(sum(docs, []), "<u2"), lengths_to_offsets([*map(len, docs)]), idf, 3.5
    )

    def bm25_weight(term, doc):
        return (
            idf[term]
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 1.2 * (0.25 + 0.75 * len(doc) / 3.5))
        )

    assert index.scores(0) == pytest.approx(
        [sum(bm25_weight(term, doc) for term in (1, 2, 3)) for doc in docs]
    )


def test_scores_include_all_rare_and_common_terms_of_long_seed_document():
    docs = np.random.default_rng(0).zipf(1.3, (200, 300)) % 2000
    term_counts = np.array([np.bincount(doc, minlength=2000) for doc in docs])
    idf = np.linspace(0.1, 5, 2000)
    weights = idf * term_counts * 2.2 / (term_counts + 1.2)

    index = ShardIndex(
        docs.ravel().astype("<u2"), lengths_to_offsets([300] * 200), idf, 300
    )

    for seed_idx in range(0, 200, 20):
        assert index.scores(seed_idx) == pytest.approx(
            weights @ (term_counts[seed_idx] > 0)
        )


def test_retrieves_document_sharing_only_low_weight_terms_with_seed(spark):
    high_weight_text = generate_text("heavy", 100)
    low_weight_text = " ".join(TOPICS[:2])
    rows = [
        (0, f"{high_weight_text} {high_weight_text} {low_weight_text}"),
        (1, high_weight_text),
        (2, "12345"),
        (3, low_weight_text),
    ]

    packed_df = pack_by_retrieval(
        documents(spark, rows), Vocabulary.load(TOKENIZER_FILE), 1
    )

    assert [
        doc_id
        for *_, doc_id in sorted(
            collect_rows(packed_df, "sequence_id", "offset", "doc_id")
        )
    ] == [0, 1, 3, 2]


@pytest.mark.parametrize("shard_tokens", [10**6, 6000])
def test_sequences_group_documents_by_topic(spark, shard_tokens):
    rows = [
        (n, generate_text(n, 10, [f"{word} the " for word in TOPICS[n % 4].split()]))
        for n in range(400)
    ]

    packed_df = pack_by_retrieval(
        documents(spark, rows), Vocabulary.load(TOKENIZER_FILE), 1, 256, shard_tokens
    )

    topic_token_counts = defaultdict(Counter)
    for sequence_id, doc_id, length in collect_rows(
        packed_df, "sequence_id", "doc_id", "length"
    ):
        topic_token_counts[sequence_id][doc_id % 4] += length
    assert (
        np.mean(
            [
                max(counts.values()) / counts.total()
                for counts in topic_token_counts.values()
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize("own_ids", [True, False])
def test_duplicates_spread_across_bounded_shards_regardless_of_partitioning(
    spark, own_ids
):
    docs = documents(
        spark,
        [
            (n if n % 3 or own_ids else None, generate_text(n % 3 and n, 30))
            for n in range(900)
        ],
    )

    segments = collect_rows(
        pack_by_retrieval(docs, Vocabulary.load(TOKENIZER_FILE), 1, 128, 8000)
    )

    documents_per_shard = Counter(
        segment[4] >> 32 for segment in segments if segment[1] == 0
    )
    assert max(documents_per_shard.values()) < 120
    assert documents_per_shard.total() == 900
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(
            pack_by_retrieval(
                docs.repartition(5), Vocabulary.load(TOKENIZER_FILE), 1, 128, 8000
            ),
            segments,
        )


@pytest.mark.parametrize("end_id", [1, 2**16])
def test_tokenizer_is_not_built_on_driver_and_token_ids_are_not_truncated(
    spark, ids_of, end_id
):
    text = generate_text(1, 20)
    encoder_for.cache_clear()

    packed_df = pack_by_retrieval(
        documents(spark, [(1, text)]), Vocabulary.load(TOKENIZER_FILE), end_id
    )

    assert collect_rows(packed_df, "token_ids") == [
        (np.array([*ids_of(text)[:-1], end_id], "<u4").tobytes(),)
    ]
    assert encoder_for.cache_info().misses == 0


def test_edge_case_rows_with_extra_columns_round_trip_through_packing(spark, ids_of):
    packed_df = pack_by_retrieval(
        with_colliding_columns(documents(spark, edge_case_rows())),
        Vocabulary.load(TOKENIZER_FILE),
        1,
        64,
    )

    reconstructed = []
    for _, _, doc_id, start, token_ids in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "doc_id", "start", "token_ids")
    ):
        reconstructed.append(
            (doc_id, reconstructed.pop()[1] + token_ids if start else token_ids)
        )
    assert_same_rows(
        reconstructed,
        [(doc_id, ids_of(text).tobytes()) for doc_id, text in edge_case_rows()],
    )
    assert (
        pack_by_retrieval(
            documents(spark, []), Vocabulary.load(TOKENIZER_FILE), 1
        ).collect()
        == []
    )
