"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainfare.llm.pii import find_personal_data, redact
from rainfare.llm.pii_spans import (
    HIGH_CONFIDENCE_KINDS,
    find_candidate_spans,
    find_high_confidence_spans,
)
from rainfare.llm.queries import personal_data_spans
from rainfare.llm.weak_supervision import LabelModel
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_stored_documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows, collect_values


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_values(spark, texts: list[str]) -> list[list[tuple]]:
    rows = sorted(
        collect_rows(find_personal_data(documents(spark, list(enumerate(texts))))),
        key=lambda row: row[0],
    )
    return [
        [(span["kind"], texts[doc_id][span["start"] : span["end"]]) for span in spans]
        for doc_id, spans in rows
    ]


FRAGMENTS = [
    "a",
    "é",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0255",
    "256.",
    "1.2.",
    "55501",
    "4242424242424242",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_high_confidence_spans_match_reference_regexes(text):
    assert sorted(find_high_confidence_spans(text)) == sorted(
        find_reference_spans(text)
    )


def test_query_keeps_high_confidence_spans_and_adds_only_secrets_on_synthetic_text(
    spark, medium
):
    result_df = personal_data_spans(spark, medium.folder)

    expected = []
    for doc_id, text in read_stored_documents(medium):
        spans = find_reference_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_KINDS
        ]
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(formatted_spans.encode()).hexdigest())
        )
    assert_same_rows(result_df.drop("spans"), expected)
    assert set(re.findall("[a-z]+", ",".join(collect_values(result_df, "spans")))) == {
        *HIGH_CONFIDENCE_KINDS,
        "secret",
    }


def test_weak_supervision_detects_pii_and_ignores_lookalikes(spark):
    cases = {
        "😀 Ask Dr. Maria Garcia, call (212) 555-0187.": [
            ("name", "Maria Garcia"),
            ("telephone", "(212) 555-0187"),
        ],
        "write to kim [at] example [dot] org soon": [
            ("mailbox", "kim [at] example [dot] org")
        ],
        "my SSN is 123-45-6789": [("ssn", "123-45-6789")],
        "pay to DE89 3704 0044 0532 0130 00 today": [
            ("account", "DE89 3704 0044 0532 0130 00")
        ],
        "who lives at 12 Maple Street now": [("address", "12 Maple Street")],
        'token = "0a1b2c3d4e5f60718293a4b5"': [("secret", "0a1b2c3d4e5f60718293a4b5")],
        "see commit 0a1b2c3d4e5f60718293a4b5 and order 2125550187": [],
        "under the General Public License in New York, 4242424242424241 times, from 1.2.3.256": [],
    }

    assert detect_pii_values(spark, list(cases)) == list(cases.values())


@pytest.mark.parametrize("at", [" at ", "[at]", " [at] ", "(at)", " (at) "])
@pytest.mark.parametrize("dot", [".", " dot ", "[dot]", " (dot) "])
def test_obfuscated_email_variants_are_candidates(at, dot):
    email = f"kim{at}example{dot}org"

    assert find_candidate_spans(email, []) == [("mailbox", 0, len(email))]


def test_detects_obfuscated_email_with_literal_dot_and_long_secrets(spark):
    # The email address and keys are synthetic test data.
    keys = ["sk-" + "a1B2" * 40, "sk-" + "aB" * 100 + "7", "sk-" + "a1B2" * 50_000]

    detected = detect_pii_values(
        spark, ["contact john at gmail.com", *(f'token = "{key}"' for key in keys)]
    )

    assert detected == [
        [("mailbox", "john at gmail.com")],
        *([("secret", key)] for key in keys),
    ]


def test_classifier_detects_name_missed_by_labelling_functions(spark):
    name_texts = [f"{generate_text(n, 3)} Dr. Zorv Quenth said so" for n in range(40)]
    location_texts = [
        f"{generate_text(n, 3)} in {generate_text(-n, 2).title()} today"
        for n in range(1, 40)
    ]

    detected = detect_pii_values(
        spark, ["and Zorv Quenth left", *name_texts, *location_texts]
    )

    assert detected[:2] == [[("name", "Zorv Quenth")]] * 2
    assert not any(detected[-len(location_texts) :])


def test_expectation_maximisation_recovers_labelling_function_vote_rates():
    rng = np.random.default_rng(1)
    polarities = np.array([True, True, True, False])
    rates = np.array([[0.01, 0.05, 0.3, 0.5], [0.9, 0.6, 0.35, 0.01]])
    true_labels = (rng.random(200_000) < 0.2).astype(int)
    votes, counts = np.unique(
        rng.random((len(true_labels), 4)) < rates[true_labels],
        axis=0,
        return_counts=True,
    )

    model = LabelModel.fit(polarities, votes, counts)

    assert model.share == pytest.approx(0.2, abs=0.02)
    assert model.rates == pytest.approx(rates, abs=0.04)
    assert (model.probabilities(np.eye(4, dtype=bool)) > 0.5).tolist() == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "+1", "a@", "Aa ", "a1-", "a at a dot "]
)
def test_long_repetitive_input_takes_linear_time(unit):
    text = f"{unit * 200_000}@ 1 dot "
    start_time = time.process_time()

    find_candidate_spans(text, find_high_confidence_spans(text))

    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_extra_columns(spark):
    rows = [*edge_case_rows(), (8, f"{generate_text(1, 200_000)} end@example.org")]

    result_df = find_personal_data(with_colliding_columns(documents(spark, rows)))

    assert_same_rows(
        result_df.select("doc_id", F.size("spans")),
        [(doc_id, int(doc_id == 8)) for doc_id, _ in rows],
    )
    assert find_personal_data(documents(spark, [])).collect() == []


def test_redaction_handles_overlapping_spans(spark):
    docs = documents(
        spark, [(1, "😀 ann@10.0.0.1 or +1 (212) 555-0187!"), (2, "nothing"), (3, None)]
    )

    redacted_df = docs.join(find_personal_data(docs), "doc_id").select(
        redact(F.col("text"), F.col("spans"))
    )

    assert_same_rows(
        redacted_df, [("😀 [email][ip] or [phone]!",), ("nothing",), (None,)]
    )
