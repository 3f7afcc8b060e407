"""Detect personally identifiable information (PII) using weak supervision.

Well-formed email addresses, IP addresses, card numbers and phone numbers are high-confidence matches. High-recall
patterns generate further candidates: names, street addresses, local phone numbers, account and social security
numbers, obfuscated email addresses and secrets. Regex, gazetteer and context labelers vote on each candidate. A label
model uses expectation-maximization over the votes of the whole corpus to estimate each labeler's reliability per PII
kind, and its soft labels train a logistic span classifier. The classifier also uses word, shape and context features,
so it can accept spans that no labeler covers.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rainfare.llm.batches import Batches, iter_chunks, flatten_lists, map_batches
from rainfare.llm.pii_labelers import LABELERS, Labeler
from rainfare.llm.pii_spans import (
    KINDS,
    find_candidate_spans,
    find_high_confidence_spans,
    has_valid_check_digits,
)
from rainfare.llm.tables import stratified_sample, valid_utf8_text, store
from rainfare.llm.weak_supervision import LabelModel, fit_logistic

# Bounds the vote counts collected to the driver, which have one row per kind and vote pattern.
MAX_LABELERS = 16

_FEATURE_GROUPS = ("look", "wording", "voters")
_PER_GROUP = 2**14
_NUM_FEATURES = len(_FEATURE_GROUPS) * _PER_GROUP
_CONTEXT_CHARACTERS = 40

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_EVIDENCE_FIELDS = {
    "value": pa.string(),
    "before": pa.string(),
    "after": pa.string(),
    "check_digits": pa.bool_(),
}
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "certain": pa.list_(pa.struct(_SPAN_FIELDS)),
        "candidates": pa.list_(pa.struct(_SPAN_FIELDS | _EVIDENCE_FIELDS)),
    }
)


def find_personal_data(
    docs: DataFrame,
    labelers: Sequence[Labeler] = LABELERS,
    min_probability: float = 0.5,
    sample_size: int = 20_000,
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full text, sorted by start and then ``KINDS`` order.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``probability``, which is 1 for
    high-confidence kinds. The classifier is trained on at most ``sample_size`` candidates, stratified equally across
    vote patterns. Texts are read once and never shuffled, and no intermediate table contains raw text.

    Null and empty texts have no spans, and run time is linear in text length. Rows with null ids and duplicate rows
    each produce an output row. Empty input produces empty output. Other columns are ignored.
    """
    if len(labelers) > MAX_LABELERS or not any(
        labeler.supports for labeler in labelers
    ):
        raise ValueError(
            f"there must be at most {MAX_LABELERS} labelers, and one that supports"
        )
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text())
    scanned = map_batches(texts, _scan_batches, from_arrow_schema(_SCAN_SCHEMA))
    with_votes = F.transform(
        "candidates",
        lambda candidate: candidate.withField(
            "votes", _build_vote_mask(candidate, labelers)
        ),
    )
    with_features = F.transform(
        with_votes, lambda candidate: _featurize_candidate(candidate, labelers)
    )
    featurized = store(scanned.withColumn("candidates", with_features))

    weights = _train_classifier(
        featurized.select("doc_id", F.inline("candidates")), labelers, sample_size
    )
    return featurized.select(
        "doc_id", _select_accepted_spans(weights, min_probability).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span from ``find_personal_data`` with a placeholder for its kind, such as ``[email]``."""

    def replace_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(
            text, acc["done"] + 1, (span["start"] - acc["done"]).cast("int")
        )
        redacted = F.concat(
            acc["text"], preceding_text, F.lit("["), span["kind"], F.lit("]")
        )
        return F.struct(
            redacted.alias("text"),
            F.greatest(acc["done"], span["end"].cast("int")).alias("done"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))
    return F.aggregate(
        spans,
        initial,
        replace_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["done"] + 1)),
    )


def _scan_batches(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        texts = chunk["text"].to_pylist()
        high_confidence_spans = [find_high_confidence_spans(text) for text in texts]
        candidates = [
            [
                _extract_evidence(text, *span)
                for span in find_candidate_spans(text, excluded_spans)
            ]
            for text, excluded_spans in zip(texts, high_confidence_spans, strict=True)
        ]
        yield pa.record_batch(
            [chunk["doc_id"], high_confidence_spans, candidates], schema=_SCAN_SCHEMA
        )


def _extract_evidence(text: str, kind: str, start: int, end: int) -> tuple:
    before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    after = text[end : end + _CONTEXT_CHARACTERS]
    return (
        kind,
        start,
        end,
        text[start:end],
        before,
        after,
        has_valid_check_digits(kind, text[start:end]),
    )


def _build_vote_mask(candidate: Column, labelers: Sequence[Labeler]) -> Column:
    """Build a bitmask with one bit set for each labeler that fires."""
    return sum(
        F.when(labeler.fires(candidate), 2**bit).otherwise(0)
        for bit, labeler in enumerate(labelers)
    )


def _featurize_candidate(candidate: Column, labelers: Sequence[Labeler]) -> Column:
    """Replace the candidate's raw text with hashed features, keeping its span and votes."""
    kind = candidate["kind"]
    value = candidate["value"]
    votes = candidate["votes"]
    fired_labelers = F.array_compact(
        F.array(
            *(
                F.when(F.getbit(votes, F.lit(bit)) == 1, bit)
                for bit in range(len(labelers))
            )
        )
    )
    shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9")
    previous_word = F.lower(F.substring_index(F.rtrim(candidate["before"]), " ", -1))
    words = F.array_union(F.split(F.lower(value), " "), F.array(previous_word))

    def hash_features(group: int, raw_features: Column) -> Column:
        """Hash features into a separate index range per group, so word features cannot collide with vote features."""
        indices = F.transform(
            raw_features,
            lambda feature: F.pmod(F.hash(kind, feature), F.lit(_PER_GROUP))
            + group * _PER_GROUP,
        )
        return indices.alias(_FEATURE_GROUPS[group])

    features = [
        hash_features(group, raw_features)
        for group, raw_features in enumerate(
            [F.array(kind, shape), words, fired_labelers]
        )
    ]
    return F.struct(
        *(candidate[name].alias(name) for name in [*_SPAN_FIELDS, "votes"]), *features
    )


def _train_classifier(
    candidates: DataFrame, labelers: Sequence[Labeler], sample_size: int
) -> np.ndarray:
    """Train the span classifier and return its weights. The label model is fitted on corpus-wide vote counts."""
    vote_counts = (
        candidates.groupBy("kind", "votes")
        .count()
        .toPandas()
        .sort_values(["kind", "votes"])
    )
    if vote_counts.empty:
        return np.zeros(_NUM_FEATURES)
    supports = np.array([labeler.supports for labeler in labelers])
    pattern_counts = {}
    soft_labels = {}
    for kind, kind_counts in vote_counts.groupby("kind"):
        votes = (
            kind_counts["votes"].to_numpy()[:, None] >> np.arange(len(labelers)) & 1
            == 1
        )
        patterns = [f"{kind} {pattern}" for pattern in kind_counts["votes"]]
        pattern_counts.update(zip(patterns, kind_counts["count"].tolist(), strict=True))
        probabilities = LabelModel.fit(
            supports, votes, kind_counts["count"].to_numpy()
        ).probabilities(votes)
        soft_labels.update(zip(patterns, probabilities, strict=True))

    # Train on each candidate with and without its vote features, so the classifier does not just copy the labelers.
    # A candidate with no votes has no label of its own and only shows that its kind and shape are usually not PII.
    keyed_candidates = candidates.selectExpr(
        "*", "kind || ' ' || votes AS pattern", "xxhash64(*) AS draw"
    )
    examples_expr = "explode(if(votes = 0, array(look), array(look || wording, look || wording || voters))) AS features"
    sample = (
        stratified_sample(
            keyed_candidates, F.col("pattern"), pattern_counts, sample_size
        )
        .selectExpr("pattern", examples_expr)
        .toArrow()
    )
    labels = np.array(
        [soft_labels[pattern] for pattern in sample["pattern"].to_pylist()]
    )
    return fit_logistic(*flatten_lists(sample["features"]), labels, _NUM_FEATURES)


def _select_accepted_spans(weights: np.ndarray, min_probability: float) -> Column:
    weight_array = F.from_json(
        F.lit(json.dumps(weights.round(4).tolist())), "array<double>"
    )

    def with_sort_key(span: Column, probability: Column) -> Column:
        result = F.struct(
            *(span[name].alias(name) for name in _SPAN_FIELDS),
            probability.alias("probability"),
        )
        return F.struct(
            span["start"],
            F.array_position(F.lit(list(KINDS)), span["kind"]),
            result.alias("span"),
        )

    def score_candidate(candidate: Column) -> Column:
        features = F.concat(*(candidate[group] for group in _FEATURE_GROUPS))
        margin = F.aggregate(
            features,
            F.lit(0.0),
            lambda acc, feature: acc + F.get(weight_array, feature),
        )
        return with_sort_key(candidate, 1 / (1 + F.exp(-margin)))

    accepted = F.filter(
        F.transform("candidates", score_candidate),
        lambda scored: scored["span"]["probability"] > min_probability,
    )
    return F.sort_array(
        F.concat(
            F.transform("certain", lambda span: with_sort_key(span, F.lit(1.0))),
            accepted,
        )
    )["span"]
