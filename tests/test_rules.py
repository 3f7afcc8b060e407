"""Tests for tagging rows with user-defined rules and counting the tags."""

import pytest
from pyspark.sql import functions as F

from rainfare.functions.numeric import is_finite
from rainfare.operators import rules
from rainfare.operators.rules import REASONS_COLUMN, Rule
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    collect_rows,
    collect_values,
)

SIZE_RULES = [
    Rule("small", "n < 10"),
    Rule("even", "n % 2 = 0"),
    Rule("never", "false"),
]


@pytest.fixture
def numbers(spark):
    return make_df(spark, "n int", [(2,), (2,), (3,), (11,), (12,), (None,)])


def test_tags_preserve_rule_order_and_null_matches_no_rule(numbers):
    tags = collect_values(rules.tag(numbers, SIZE_RULES), REASONS_COLUMN)

    assert tags == [["small", "even"], ["small", "even"], ["small"], [], ["even"], []]


def test_accepted_and_rejected_rows_are_complements(numbers):
    tagged_df = rules.tag(numbers, SIZE_RULES)

    assert (
        collect_values(rules.accepted(tagged_df), "n")
        == collect_values(rules.filter_passing(numbers, SIZE_RULES), "n")
        == [11, None]
    )
    assert collect_values(rules.filter_rejected(tagged_df), "n") == [2, 2, 3, 12]
    assert collect_values(rules.filter_by_reason(tagged_df, "even"), "n") == [2, 2, 12]


def test_retagging_overwrites_tags_and_preserves_special_column_names(spark):
    df = make_df(spark, "`a.b c` int", [(1,)])

    retagged_df = rules.tag(rules.tag(df, [Rule("old", F.lit(True))]), [])

    assert retagged_df.columns == ["a.b c", REASONS_COLUMN]
    assert collect_rows(retagged_df) == [(1, [])]


@pytest.mark.parametrize("names", [["twice", "twice"], [""], ["a,b"]])
def test_rejects_duplicate_or_invalid_rule_names(numbers, names):
    with pytest.raises(ValueError, match="rule names"):
        rules.tag(numbers, [Rule(name, "true") for name in names])


def test_rows_count_once_in_totals_and_once_per_reason(numbers):
    inputs = {
        "all": rules.tag(numbers, SIZE_RULES),
        "clean": rules.tag(numbers.filter("n = 11"), SIZE_RULES),
    }

    counts_df = rules.reconciled_reason_counts(inputs)

    assert collect_rows(counts_df) == [
        ("all", "even", 3, 6, 2, 4),
        ("all", "small", 3, 6, 2, 4),
    ]


def test_reason_overlap_counts_exclusive_rejections(numbers):
    overlap_df = rules.reason_overlap(rules.tag(numbers, SIZE_RULES))

    assert_same_rows(
        overlap_df,
        [("even", "even", 3, 1), ("even", "small", 2, 2), ("small", "small", 3, 1)],
    )


def test_is_finite_never_returns_null(spark):
    df = make_df(
        spark, "v double", [(value,) for value in (0.0, -1e308, None, NAN, INF, -INF)]
    )

    assert collect_values(df.withColumn("finite", is_finite("v")), "finite") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
