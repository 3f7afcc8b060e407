import random
import re

import pytest
from pyspark.sql import functions as F

from rainfare.llm.edit_distance import may_be_within_edits, parity_sketch, within_edits
from rainfare.llm.line_dedup import remove_repeated_lines
from rainfare.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_stored_documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows, executed_plan, make_df, collect_rows


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check the edit distance bound by recursively trying substitution, deletion and insertion at the first mismatch."""
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    mismatch = next((n for n, (a, b) in enumerate(zip(left, right)) if a != b), None)
    offsets = [(1, 1), (1, 0), (0, 1)]
    return mismatch is None or any(
        is_within_edit_distance(
            left[mismatch + a :], right[mismatch + b :], max_edits - 1
        )
        for a, b in offsets
    )


def brute_force_dedup(
    rows: list[tuple], max_edits: int = 2, min_length: int = 30
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            fuzzy_matches = (
                is_within_edit_distance(line, other, max_edits)
                for other in seen
                if min(len(line), len(other)) >= min_length
            )
            if not line.strip(" \t\r") or not (line in seen or any(fuzzy_matches)):
                retained_lines.append(line)
            seen.update([line] if line.strip(" \t\r") else [])
        non_blank_count = sum(bool(line.strip(" \t\r")) for line in lines)
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                non_blank_count,
                len(lines) - len(retained_lines),
            )
        )
    return result


def apply_random_edits(
    line: str, num_edits: int, rng: random.Random, alphabet: str = "abé😀"
) -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", *alphabet])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_banded_edit_distance_matches_levenshtein(spark, limit):
    rng = random.Random(limit)
    lines = [
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 2, 5, 20, 90])))
        for _ in range(1500)
    ]
    rows = [
        (line, apply_random_edits(line, rng.randint(0, 2 * limit + 2), rng))
        for line in lines
    ]
    pairs = make_df(spark, "a string, b string", rows)
    a = F.col("a")
    b = F.col("b")

    is_candidate = may_be_within_edits(parity_sketch(a), parity_sketch(b), limit)
    outcomes = set(
        collect_rows(
            pairs.select(
                F.levenshtein(a, b) <= limit, within_edits(a, b, limit), is_candidate
            ).toDF(*"xyz")
        )
    )

    assert outcomes - {(False, False, True), (False, False, False)} == {
        (True, True, True)
    }


@pytest.mark.parametrize(
    ("edits", "lines_per_tile"), [(0, 1024), (1, 1024), (2, 1024), (2, 3), (3, 5)]
)
def test_randomly_edited_lines_match_brute_force(spark, edits, lines_per_tile):
    rng = random.Random(edits)
    bases = [
        "".join(rng.choices("abé😀", k=length)) for length in (4, 8, 9, 10, 14, 25, 70)
    ] + ["", " "]
    lines = [
        apply_random_edits(rng.choice(bases), rng.randint(0, 5), rng)
        for _ in range(500)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]

    result_df = remove_repeated_lines(documents(spark, rows), edits, 8, lines_per_tile)

    assert_same_rows(result_df, brute_force_dedup(rows, edits, 8))


def test_templated_lines_match_brute_force(spark):
    rng = random.Random(1)
    codes = [
        "".join(rng.choices("0123456789", k=rng.choice([0, 5, 6]))) for _ in range(600)
    ]
    rows = [
        (n, f"This page was printed for ticket {code} and is not an invoice.")
        for n, code in enumerate(codes)
    ]

    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), lines_per_tile=50),
        brute_force_dedup(rows),
    )


def test_query_matches_brute_force_without_python_udfs_or_cross_joins(spark, small):
    result_df = deduplicated_lines(spark, small.folder)

    assert_same_rows(result_df, brute_force_dedup(read_stored_documents(small)))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", executed_plan(result_df)
    )


def test_very_long_lines_are_compared_in_full(spark):
    line = generate_text(1, 15_000)
    rows = [(1, line), (2, f"X{line}Y"), (3, f"{line}abc")]

    result_df = remove_repeated_lines(documents(spark, rows))

    assert_same_rows(result_df.select("doc_id", "n_removed"), [(1, 0), (2, 1), (3, 0)])


def test_hash_collision_does_not_remove_distinct_lines(spark):
    # The second line is crafted so that its 64-bit hash collides with that of the first.
    rows = list(
        enumerate(
            [
                "an ordinary line",
                "poglpsqtpwXMjCVE",
                "poglpsqtpwXMjCVE",
                "an ordinary lime",
            ]
        )
    )
    docs = documents(spark, rows)
    assert docs.select(F.xxhash64("text")).distinct().count() == 2

    result_df = remove_repeated_lines(docs, min_length=8)

    assert_same_rows(
        result_df.select("doc_id", "n_removed"), [(0, 0), (1, 0), (2, 1), (3, 1)]
    )


def test_document_with_many_lines_takes_linear_time(spark):
    result_df = remove_repeated_lines(documents(spark, [(1, "a line\n" * 500_000)]))

    assert collect_rows(result_df) == [(1, "a line\n", 500_000, 499_999)]


def test_handles_edge_case_rows_and_extra_columns(spark):
    result_df = remove_repeated_lines(
        with_colliding_columns(documents(spark, edge_case_rows()))
    )

    changed_texts = {5: "çà 😀 日本語 İß\r\n", None: "", 2**62: ""}
    expected = [
        (doc_id, text and changed_texts.get(doc_id, text), "extra")
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(result_df.select("doc_id", "text", "lines"), expected)
    assert (
        collect_rows(result_df.where("doc_id IN (1, 2, 3)"), "n_lines", "n_removed")
        == [(0, 0)] * 3
    )
    assert remove_repeated_lines(documents(spark, [])).collect() == []
