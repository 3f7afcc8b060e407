import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rainfare.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from rainfare.llm.queries import similar_documents
from rainfare.llm.shingles import Similarity, build_parity_sketches, build_shingle_sets
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    replace_words,
    reference_connected_components,
    read_stored_documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows


def shingles(text: str, size: int) -> set:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(rows: list[tuple], size: int, threshold: str) -> list[tuple]:
    sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    min_similarity = Fraction(threshold)
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(sets.items(), 2)
        if min(len(a), len(b)) > 0.99 * float(min_similarity) * max(len(a), len(b))
        and (overlap := len(a & b)) >= min_similarity * (len(a) + len(b) - overlap)
    ]
    return [
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in reference_connected_components(sets, edges).items()
    ]


def make_near_duplicate_docs(seed: int) -> list[tuple]:
    """Generate texts of varying length, then chains of copies with a few words replaced, inserted or deleted."""
    rng = random.Random(seed)
    texts = [
        generate_text(num_words, num_words)
        for num_words in (1, 2, 4, 8, 12, 13, 19, 28, 41, 60, 95, 140, 210)
    ]
    for i in range(500):
        words = rng.choice(texts).split()
        position = rng.randint(0, len(words))
        words[position : position + rng.randint(0, 2)] = generate_text(
            ("new", i), rng.randint(0, 3)
        ).split()
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts, strict=True))


def test_query_matches_brute_force(spark, medium):
    assert_same_rows(
        similar_documents(spark, medium.folder),
        brute_force_clusters(read_stored_documents(medium), 3, "0.9"),
    )


@pytest.mark.parametrize(
    ("size", "threshold", "tile_load"),
    [(3, "0.9", 2**19), (5, "0.8", 4000), (1, "0.5", 9000), (2, "1", 2**19)],
)
def test_near_duplicate_chains_match_brute_force(spark, size, threshold, tile_load):
    rows = make_near_duplicate_docs(size)

    result_df = find_similar_components(
        documents(spark, rows), Similarity(size, float(threshold)), tile_load
    )

    assert_same_rows(result_df, brute_force_clusters(rows, size, threshold))


@pytest.mark.parametrize("threshold", ["0.9", "0.8"])
def test_dense_cluster_near_threshold_and_shared_boilerplate_match_brute_force(
    spark, threshold
):
    rng = random.Random(4)
    base = generate_text("base", 100)
    changes = [
        (rng.sample(range(0, 100, 3), rng.randint(2, 8)), rng.randrange(40))
        for _ in range(500)
    ]
    texts = [replace_words(base, *positions, salt=salt) for positions, salt in changes]
    rows = list(
        enumerate(
            texts + [f"{base} {generate_text(i, i % 40)}" for i in range(1, 200, 2)]
        )
    )

    result_df = find_similar_components(
        documents(spark, rows), Similarity(3, float(threshold)), tile_load=30_000
    )

    assert_same_rows(result_df, brute_force_clusters(rows, 3, threshold))


def test_pairs_are_listed_once_and_identical_sets_link_to_lowest_id(spark):
    rows = make_near_duplicate_docs(9)
    min_id_by_set = {}
    expected = []
    for doc_id, shingle_set in (
        (doc_id, frozenset(shingles(text, 3))) for doc_id, text in sorted(rows) if text
    ):
        pairs = [
            (
                doc_id,
                other_id,
                len(shingle_set & other_set) / len(shingle_set | other_set),
            )
            for other_set, other_id in min_id_by_set.items()
        ]
        expected += (
            [(doc_id, min_id_by_set[shingle_set], 1.0)]
            if shingle_set in min_id_by_set
            else [pair for pair in pairs if pair[2] >= 0.8]
        )
        min_id_by_set.setdefault(shingle_set, doc_id)

    assert_same_rows(
        find_similar_pairs(
            documents(spark, rows + rows[:50]), Similarity(3, 0.8), 9000
        ),
        expected,
    )


def test_links_pairs_exactly_at_threshold_for_all_sizes(spark):
    rows = []
    for scale in range(1, 60):
        words = [f"w{scale}x{position}" for position in range(10 * scale + 2)]
        rows += [
            words,
            words[: 9 * scale + 2],
            [word.upper() for word in words[scale + 1 :]],
        ]
    rows = [(doc_id, "\t\x0b ".join(words)) for doc_id, words in enumerate(rows)]

    result_df = find_similar_components(
        documents(spark, rows), Similarity(3, 0.9)
    ).drop("n_shingles")

    assert_same_rows(
        result_df, [(doc_id, doc_id - (doc_id % 3 == 1)) for doc_id, _ in rows]
    )


@pytest.mark.parametrize("width", [1, 7, 64])
def test_hamming_distance_never_exceeds_the_symmetric_difference(width):
    texts = [
        replace_words(generate_text(1, 200), *range(0, 10 * edits, 10))
        for edits in range(20)
    ]
    hashes, offsets = build_shingle_sets(pa.array(texts), 3)

    sketches = build_parity_sketches(
        1 << (hashes & 63), hashes, offsets, np.full(20, width)
    ).reshape(20, width)

    distances = np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    assert (
        distances <= [len(shingles(text, 3) ^ shingles(texts[0], 3)) for text in texts]
    ).all()
    assert distances[1:].all()


def test_handles_edge_case_rows_and_extra_columns(spark):
    docs = with_colliding_columns(documents(spark, edge_case_rows()))

    result_df = find_similar_components(docs)

    components = [1, 2, 3, 4, 5, 6, 6, 7, 7, 6, None, -(2**63), 6]
    expected = [
        (doc_id, len(shingles(text or "", 5)), component_id)
        for (doc_id, text), component_id in zip(edge_case_rows(), components)
    ]
    assert_same_rows(result_df, expected)
    representatives = {
        row
        for row, component_id in zip(edge_case_rows(), components)
        if row[0] == component_id
    }
    assert_same_rows(
        drop_near_duplicates(docs),
        with_colliding_columns(documents(spark, list(representatives))),
    )
    assert find_similar_components(documents(spark, [])).collect() == []


@pytest.mark.parametrize("arguments", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_similarity_config(arguments):
    with pytest.raises(ValueError, match="threshold"):
        Similarity(*arguments)
