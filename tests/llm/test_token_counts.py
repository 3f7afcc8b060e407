import os
import string
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rainfare.llm.queries import document_token_counts
from rainfare.llm.token_counts import CountCache, count_tokens
from rainfare.llm.tokenizer import Vocabulary, encoder_for
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_stored_documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows, list_parquet_files, collect_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0 　́\0<.'sΣİé1😀日", "  ", "\n\n", "the", "'ll"]
FRAGMENTS += [
    " the",
    " ß",
    "àÿ",
    "The",
    "E",
    ",",
    "=\u0338",
    "<|endoftext|>",
    "<|Endoftext|>",
]


@cache
def library(name: str):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    if name == PIECES:
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def compute_expected_counts(rows: list[tuple], name: str = BYTES) -> list[tuple]:
    return [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=8,
    )
)
def test_encoder_ids_match_reference_tokenizer(name, texts):
    encoder = encoder_for(Vocabulary.load(name))

    ids, offsets = encoder.encode(pa.array(texts, pa.string()))

    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        *map(library(name), texts)
    ]
    assert encoder.by_word == (name != PIECES)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_lowercase_only_combining_marks_do_not_compose_with_uppercase(name):
    texts = [
        f"a {capital}{chr(mark)}b"
        for capital in string.ascii_uppercase
        for mark in range(0x300, 0x370)
    ]

    ids, offsets = encoder_for(Vocabulary.load(name)).encode(pa.array(texts))

    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        *map(library(name), texts)
    ]


def test_query_counts_match_reference_tokenizer(spark, medium):
    expected = [
        (*row, row[2] > 512)
        for row in compute_expected_counts(read_stored_documents(medium))
    ]

    assert_same_rows(document_token_counts(spark, medium.folder), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    token_cache = CountCache(spark, str(tmp_path))
    vocabulary = Vocabulary.load(BYTES)
    first = [(1, "one text"), (2, "one text"), (3, "another")]
    second = [(4, "another"), (5, "a third text")]

    count_tokens(documents(spark, first), vocabulary, token_cache)
    assert token_cache.read(vocabulary).count() == 2
    count_tokens(documents(spark, second), vocabulary, token_cache)
    files = list_parquet_files(tmp_path)

    assert_same_rows(
        count_tokens(documents(spark, first + second), vocabulary, token_cache),
        compute_expected_counts(first + second),
    )
    assert token_cache.read(vocabulary).count() == 3
    assert list_parquet_files(tmp_path) == files


def test_cache_hits_are_scoped_to_tokenizer(spark, tmp_path):
    valid_cache, sentinel_cache = (
        CountCache(spark, f"{tmp_path}/{name}") for name in ("honest", "marked")
    )
    rows = [(1, "Some text.")]
    vocabulary = Vocabulary.load(BYTES)
    count_tokens(documents(spark, rows), vocabulary, valid_cache)
    for _ in range(2):
        sentinel_cache.append(
            vocabulary,
            valid_cache.read(vocabulary).withColumn(
                "n_tokens", F.lit(999).cast("long")
            ),
        )

    assert collect_rows(
        count_tokens(documents(spark, rows), vocabulary, sentinel_cache)
    ) == [(1, 10, 999)]
    assert collect_rows(
        count_tokens(documents(spark, rows), Vocabulary.load(PIECES), sentinel_cache)
    ) == compute_expected_counts(rows, PIECES)


def test_texts_with_same_normalized_form_share_cache_entry(spark, tmp_path):
    token_cache = CountCache(spark, str(tmp_path))
    vocabulary = Vocabulary.load(WORDS)
    rows = [(1, "Some Text"), (2, "  some text")]

    actual = count_tokens(
        documents(spark, rows),
        vocabulary,
        token_cache,
        lambda text: F.lower(F.trim(text)),
    )

    assert_same_rows(actual, compute_expected_counts(rows, WORDS))
    assert token_cache.read(vocabulary).count() == 1


def test_handles_edge_case_rows_and_colliding_columns(spark, tmp_path):
    token_cache = CountCache(spark, str(tmp_path))
    vocabulary = Vocabulary.load(BYTES)

    assert count_tokens(documents(spark, []), vocabulary, token_cache).collect() == []
    actual = count_tokens(
        with_colliding_columns(documents(spark, edge_case_rows())),
        vocabulary,
        token_cache,
    )
    assert_same_rows(actual, compute_expected_counts(edge_case_rows()))
