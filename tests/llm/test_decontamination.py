"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rainfare.llm.alignment import align
from rainfare.llm.arrays import mix64, lengths_to_offsets
from rainfare.llm.decontamination import LeakRule, drop_contaminated, with_leaks
from rainfare.llm.queries import benchmark_leaks
from rainfare.llm.seed_index import SeedIndex
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    replace_words,
    read_stored_documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, collect_values

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEM = generate_text("item", 24)


def full_matrix_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def find_leaked_item_ids(
    spark, passages: list[str], items: list[str]
) -> list[list[int]]:
    rows = [
        (n, f"{generate_text(n, 90)} {passage} {generate_text(-n - 1, 90)}")
        for n, passage in enumerate(passages)
    ]
    leaks_df = with_leaks(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    )
    return [
        item_ids
        for _, item_ids in sorted(collect_rows(leaks_df, "doc_id", "leaks.item_id"))
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_matches_full_matrix_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))

    assert (
        score
        == full_matrix_score(item, passage)
        == full_matrix_score(item, passage[start:end])
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, medium):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for text in collect_values(
            spark.read.parquet(f"{medium.folder}/benchmark.parquet"), "text"
        )
    ]
    expected_counts = {
        doc_id: sum(map(normalize(text).__contains__, items))
        for doc_id, text in read_stored_documents(medium)
    }

    result_df = benchmark_leaks(spark, medium.folder).select(
        "doc_id", "contaminated", "n_items"
    )

    assert any(expected_counts.values())
    assert_same_rows(
        result_df,
        [(doc_id, count > 0, count) for doc_id, count in expected_counts.items()],
    )


def test_detects_near_duplicates_and_ignores_short_fragments(spark):
    words = BENCHMARK_ITEM.split()
    long_item = generate_text("long", 300)
    near_duplicates = [
        BENCHMARK_ITEM.upper().replace(" ", "”, “"),
        replace_words(BENCHMARK_ITEM, *range(3, 24, 4)),
        " ".join(word for position, word in enumerate(words) if position % 6),
        " ".join(
            word if position % 5 else f"{word} you know"
            for position, word in enumerate(words)
        ),
        " ".join(words[12:] + words[:12]),
    ]
    clean_passages = [
        " ".join(words[3:11]),
        " ".join(reversed(words)),
        " ".join(long_item.split()[100:112]),
        "",
    ]

    leaked_ids = find_leaked_item_ids(
        spark,
        [*near_duplicates, " ".join(long_item.split()[100:113]), *clean_passages],
        [BENCHMARK_ITEM, long_item],
    )

    assert leaked_ids == [[0]] * len(near_duplicates) + [[1]] + [[]] * len(
        clean_passages
    )


def test_detects_frequently_leaked_items_and_long_boilerplate(spark):
    boilerplate = generate_text("boilerplate", 15)
    item_with_boilerplate = f"{boilerplate} {generate_text('question', 30)}"

    leaked_ids = find_leaked_item_ids(
        spark,
        [BENCHMARK_ITEM] * 100 + [boilerplate] * 100 + [item_with_boilerplate],
        [BENCHMARK_ITEM, item_with_boilerplate],
    )

    assert leaked_ids == [[0]] * 100 + [[1]] * 100 + [[1]]


def test_detection_is_independent_of_document_frequency(spark):
    long_item = generate_text("long", 59)
    edited = replace_words(BENCHMARK_ITEM, *range(3, 24, 4))
    partial = " ".join(long_item.split()[20:33])
    passages = [edited, partial, " ".join(long_item.split()[:12])]

    assert find_leaked_item_ids(spark, passages, [BENCHMARK_ITEM, long_item]) == [
        [0],
        [1],
        [],
    ]
    assert (
        find_leaked_item_ids(spark, passages * 1000, [BENCHMARK_ITEM, long_item])
        == [[0], [1], []] * 1000
    )


def test_detects_short_items_and_single_seed_matches(spark):
    items = [
        "name three rivers",
        "define entropy",
        "地球为什么是圆的",
        generate_text("short", 15),
    ]
    passages = [
        *items[:3],
        replace_words(items[3], 2, 5, 8, 11),
        "name three lakes",
        "entropy define",
    ]

    assert find_leaked_item_ids(spark, passages, items) == [[0], [1], [2], [3], [], []]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 5), min_size=1, max_size=30), min_size=1, max_size=4
    ),
    st.lists(st.lists(st.integers(0, 7), max_size=30), max_size=4),
)
def test_index_preserves_best_alignment_for_texts_with_seed_match(items, texts):
    def hash_sequences(sequences):
        return mix64(np.array(sum(sequences, []), np.int64)), lengths_to_offsets(
            [*map(len, sequences)]
        )

    def get_ngrams(words, size):
        return {
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        }

    texts = [*texts, *(item[:3] + [9] + item[4:] for item in items)]
    index, (words, offsets), best_scores = (
        SeedIndex(*hash_sequences(items), 3, LeakRule().required_score),
        hash_sequences(texts),
        {},
    )
    for item, start, end in index.passages(words, offsets):
        pair = item, np.searchsorted(offsets, start, "right") - 1
        best_scores[pair] = max(
            best_scores.get(pair, 0), align(index.words_of(item), words[start:end])[0]
        )

    for item, text in np.ndindex(len(items), len(texts)):
        score, size = full_matrix_score(items[item], texts[text]), min(
            len(items[item]), 3
        )
        if score >= index.required[item] and get_ngrams(items[item], size) & get_ngrams(
            texts[text], size
        ):
            assert best_scores[item, text] == score


def test_detects_all_items_in_partitioned_benchmark(spark, monkeypatch):
    monkeypatch.setattr("rainfare.llm.decontamination._PART_WORDS", 50)
    items = [
        f"which of the following {generate_text(f'item {n}', 20)}" for n in range(6)
    ]

    assert find_leaked_item_ids(spark, [*items, " ".join(items)], items) == [
        *([n] for n in range(6)),
        list(range(6)),
    ]


def test_reports_leak_offsets_and_breaks_ties_by_item_id(spark):
    prefix = f"😀 {generate_text(1, 150_000)} — "
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (9, BENCHMARK_ITEM),
            (4, BENCHMARK_ITEM),
            (4, BENCHMARK_ITEM),
            (1, replace_words(BENCHMARK_ITEM, 5)),
            (None, BENCHMARK_ITEM),
        ],
    )

    [leaks] = collect_values(
        with_leaks(
            documents(spark, [(1, f"{prefix}{BENCHMARK_ITEM}. {BENCHMARK_ITEM}")]),
            benchmark,
        ),
        "leaks",
    )

    assert [(leak["item_id"], leak["score"]) for leak in leaks] == [
        (4, 48),
        (9, 48),
        (None, 48),
        (1, 45),
    ]
    assert [leaks[0][name] for name in ("similarity", "start", "end")] == [
        1.0,
        len(prefix),
        len(prefix + BENCHMARK_ITEM),
    ]


def test_handles_edge_case_rows_and_extra_columns(spark):
    docs = with_colliding_columns(documents(spark, edge_case_rows()))
    benchmark = with_colliding_columns(
        make_df(
            spark,
            BENCHMARK_SCHEMA,
            [(1, None), (2, ""), (3, "x"), (4, generate_text("shared", 20))],
        )
    )

    result_df = with_leaks(docs, benchmark).selectExpr(
        "doc_id", "size(leaks)", "variant"
    )

    shared_text = generate_text("shared", 60)
    clean_df = docs.filter(
        ~docs.text.eqNullSafe(shared_text) & ~docs.text.eqNullSafe("x")
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, int(text in (shared_text, "x")), "extra")
            for doc_id, text in edge_case_rows()
        ],
    )
    assert_same_rows(drop_contaminated(docs, benchmark), clean_df)
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), docs)
    assert with_leaks(documents(spark, []), benchmark).collect() == []
