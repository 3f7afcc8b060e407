import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainfare.llm.queries import deduplicated_substrings
from rainfare.llm.substring_dedup import remove_repeated_substrings
from rainfare.llm.suffix_sort import sort_suffixes
from rainfare.session import scoped_settings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_stored_documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            deduped,
            [run.span() for run in re.finditer(b"\1+", removal_mask)],
        )
    return [results[row] for row in rows]


def run_substring_dedup(docs, *options) -> list[tuple]:
    rows = collect_rows(remove_repeated_substrings(docs, *options))
    return [
        (doc_id, deduped, [tuple(span.values()) for span in spans])
        for doc_id, deduped, spans in rows
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 9, b"a" * 30]), min_size=1
    ).map(b"".join),
    st.sampled_from([5, 20, 64]),
    st.sampled_from([0, 8, 48]),
)
def test_deep_shallow_sort_returns_suffix_and_lcp_arrays(data, depth, shallow_depth):
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data)), depth, shallow_depth
    )

    suffixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data)))
    assert suffixes == sorted(suffixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


def test_query_matches_brute_force(spark, medium):
    expected = []
    for doc_id, deduped, spans in brute_force_dedup(read_stored_documents(medium), 100):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(deduped) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )

    assert_same_rows(deduplicated_substrings(spark, medium.folder), expected)


@pytest.mark.parametrize(
    ("length", "bucket_size"), [(8, 2048), (21, 4), (100, 2048), (100, 2)]
)
def test_overlapping_and_periodic_repeats_match_brute_force(spark, length, bucket_size):
    rng = random.Random(length)
    source = generate_text(1, 150) + "é😀" * 60 + "a" * 250 + "abc" * 90
    starts_by_doc = [
        [rng.randrange(len(source)) for _ in range(rng.randint(0, 5))]
        for _ in range(80)
    ]
    rows = [
        (-n, "|".join(source[start : start + rng.randint(1, 170)] for start in starts))
        for n, starts in enumerate(starts_by_doc)
    ]

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        assert_same_rows(
            run_substring_dedup(documents(spark, rows), length, bucket_size),
            brute_force_dedup(rows, length),
        )


def test_repeat_must_reach_min_length_within_one_document(spark):
    text = generate_text(1, 80)
    rows = [
        (1, text[:150]),
        (2, text[150:300]),
        (3, text[:99]),
        (4, f"<{text[:100]}>"),
        (5, text[100:200]),
    ]

    spans_by_doc = {
        doc_id: spans
        for doc_id, _, spans in run_substring_dedup(documents(spark, rows))
    }

    assert spans_by_doc == {1: [], 2: [], 3: [], 4: [(1, 101)], 5: []}


def test_handles_edge_case_rows_and_extra_columns(spark):
    rows = [*edge_case_rows(), (8, generate_text(3, 12_000) * 3), (9, "z" * 150_000)]

    assert_same_rows(
        run_substring_dedup(with_colliding_columns(documents(spark, rows))),
        brute_force_dedup(rows, 100),
    )
    assert run_substring_dedup(documents(spark, [])) == []
