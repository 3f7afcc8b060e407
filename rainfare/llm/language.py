"""Identify languages in two steps: first the family, then the language within it.

Each text is represented as a unit vector of hashed words and letter 1- to 3-grams. One-vs-rest linear support vector
machines (SVMs) select the family. One-vs-one SVMs then vote on the language within that family, so closely related
languages are distinguished by weights trained specifically for each pair.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import (
    offsets_to_parent_indices,
    find_run_offsets,
    hash_spans,
    find_true_spans,
)
from rainfare.llm.batches import (
    CHUNK_BYTES,
    Batches,
    iter_chunks,
    flatten_lists,
    normalize_characters,
    to_list_array,
    map_batches,
)
from rainfare.llm.tables import stratified_sample, valid_utf8_text, flatten_doc_struct
from rainfare.operators.columns import with_columns_evaluated_once
from rainfare.session import add_package_to_worker_path

UNDETERMINED = "und"

# ISO 639-1 codes grouped by language family. An unlisted label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indic": ("bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

# Each classifier has 256 KB of weights, so this caps the broadcast model at 128 MB.
MAX_CLASSIFIERS = 512

_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SHORTEST_EXCERPT, _LONGEST_EXCERPT = 8, 64
_MAX_EPOCHS, _TOLERANCE, _PENALTY = 20, 0.05, 1.0

# Sigmoid slope that gives a confidence of 0.998 on the SVM margin and 0.5 on the decision boundary.
_CONFIDENCE_SLOPE = 6.0

# Text in an unknown script lies on every family's decision boundary, so require this margin to consider a family likely.
_KNOWN_LANGUAGE_MARGIN = 0.05

_Example = tuple[np.ndarray, np.ndarray]

# ``duel`` holds a one-vs-one classifier's two indices into ``languages``. It is empty for the one-vs-rest classifier.
_CLASSIFIER_SCHEMA = "languages array<string>, duel array<int>, weights array<float>"


@dataclass(frozen=True)
class LanguageFamilyModel:
    """A language family with its one-vs-rest weights and the one-vs-one weights for each pair of its languages."""

    languages: tuple[str, ...]
    against_rest: np.ndarray
    duels: Mapping[tuple[int, int], np.ndarray]


def fit_language_model(
    labelled_docs: DataFrame,
    sample_size: int = 4000,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
) -> list[LanguageFamilyModel]:
    """Train on the ``text`` and ``lang`` of at most ``sample_size`` documents, sampled evenly across languages.

    Each document yields two training examples: its full text and a short excerpt. Rows with a null label or no letters
    are ignored, and the model is empty if no rows remain. ``doc_id`` is used only for sampling.
    The classifiers are fitted in the task that holds the sample, so only their weights are collected to the driver.
    """
    sampling_key = F.xxhash64("doc_id", "text", "lang").alias("draw")
    valid_docs = labelled_docs.filter("lang IS NOT NULL").select(
        "lang", valid_utf8_text(), sampling_key
    )
    label_counts = dict(valid_docs.groupBy("lang").count().take(MAX_CLASSIFIERS + 1))
    if (
        sum(
            1 + len(group) * (len(group) - 1) // 2
            for group in _group_by_family(set(label_counts), families)
        )
        > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"the labels in lang need more than {MAX_CLASSIFIERS} classifiers"
        )
    if not label_counts:
        return []
    excerpt_length = _SHORTEST_EXCERPT + F.pmod(
        F.hash("draw"), F.lit(_LONGEST_EXCERPT - _SHORTEST_EXCERPT)
    )
    excerpt = F.substring(
        "text", F.pmod(F.hash("draw", "lang"), F.length("text") + 1), excerpt_length
    )
    sample = stratified_sample(
        valid_docs, F.col("lang"), label_counts, sample_size
    ).coalesce(1)
    texts = sample.select("lang", F.explode(F.array("text", excerpt)).alias("text"))
    classifiers = map_batches(
        texts, _fit_classifiers, _CLASSIFIER_SCHEMA, families=dict(families)
    ).toArrow()

    weights_by_family: dict[tuple[str, ...], dict] = {}
    weight_matrix = flatten_lists(classifiers["weights"])[0].reshape(-1, _NUM_FEATURES)
    for classifier, weights in zip(
        classifiers.drop_columns("weights").to_pylist(), weight_matrix, strict=True
    ):
        weights_by_family.setdefault(tuple(classifier["languages"]), {})[
            tuple(classifier["duel"])
        ] = weights
    return [
        LanguageFamilyModel(languages, weights_by_pair.pop(()), weights_by_pair)
        for languages, weights_by_pair in weights_by_family.items()
    ]


def identify_languages(docs: DataFrame, model: list[LanguageFamilyModel]) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, predicted from each row's full text without a shuffle.

    Texts that are null, empty or have no letters get ``und`` and 0, as do all texts if the model is empty. Voting ties
    are broken by the larger sum of margins, then by label order. Duplicate rows and null ids get no special handling,
    empty input gives empty output, and existing ``lang_pred`` or ``score`` columns are replaced.
    """
    add_package_to_worker_path(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict_all(texts, broadcast_model)

    packed_docs = docs.select(F.struct("*").alias("doc"), valid_utf8_text())
    predictions = with_columns_evaluated_once(packed_docs, {"verdict": predict("text")})
    return flatten_doc_struct(
        predictions, lang_pred=F.col("verdict.language"), score=F.col("verdict.score")
    )


def filter_identified_languages(
    docs: DataFrame, model: list[LanguageFamilyModel], min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows whose language is identified with a score of at least ``min_score``.

    If the model is empty, only texts with no letters are dropped.
    """
    if not model:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def fit_svm(positive: list[_Example], negative: list[_Example]) -> np.ndarray:
    """Fit a linear hinge-loss SVM on sparse unit vectors by dual coordinate descent and return its weights."""
    examples = positive + negative
    labels = [1.0] * len(positive) + [-1.0] * len(negative)
    weights = np.zeros(_NUM_FEATURES, np.float32)
    dual_coefs = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for index in rng.permutation(len(examples)).tolist():
            features, values = examples[index]
            margin_violation = 1 - labels[index] * float(
                weights.take(features) @ values
            )
            if (
                step := min(max(dual_coefs[index] + margin_violation, 0.0), _PENALTY)
                - dual_coefs[index]
            ):
                dual_coefs[index] += step
                weights[features] += step * labels[index] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _group_by_family(
    languages: set[str], families: Mapping[str, tuple[str, ...]]
) -> list[tuple[str, ...]]:
    family_groups = [
        tuple(sorted(languages.intersection(members))) for members in families.values()
    ]
    return sorted(
        [
            *filter(None, family_groups),
            *((language,) for language in languages.difference(*family_groups)),
        ]
    )


def _fit_classifiers(
    batches: Batches, families: Mapping[str, tuple[str, ...]]
) -> Batches:
    examples = _collect_examples(batches)
    for languages in _group_by_family(set(examples), families):
        for pair, weights in _fit_family(languages, examples):
            columns = {
                "languages": pa.array(languages),
                "duel": pa.array(pair, pa.int32()),
                "weights": weights,
            }
            yield pa.record_batch(
                {
                    name: to_list_array(values, np.array([0, len(values)]))
                    for name, values in columns.items()
                }
            )


def _fit_family(
    languages: tuple[str, ...], examples: Mapping[str, list[_Example]]
) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
    positive = [example for language in languages for example in examples[language]]
    negative = [
        example
        for language in sorted(examples.keys() - languages)
        for example in examples[language]
    ]
    yield (), fit_svm(positive, negative)
    for i, j in combinations(range(len(languages)), 2):
        yield (i, j), fit_svm(examples[languages[i]], examples[languages[j]])


def _vectorize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse vectors as (row, feature, value) arrays, where values are square roots of relative frequencies."""
    codes, offsets = normalize_characters(texts, digits=False)
    # Only the first text in a chunk can be very long. Count its features in blocks to limit temporary array sizes.
    blocks = pairwise([0, *range(CHUNK_BYTES, offsets[1], CHUNK_BYTES), len(codes)])
    partial_counts = [
        _count_features(codes[start:end], offsets.clip(start, end) - start)
        for start, end in blocks
    ]
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    if len(partial_counts) > 1:
        keys, inverse_indices = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse_indices, counts)
    rows = keys >> _FEATURE_BITS
    return (
        rows,
        keys & (_NUM_FEATURES - 1),
        np.sqrt(counts / np.bincount(rows, counts)[rows]),
    )


def _count_features(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct keys and their counts. Each key packs the row into its high bits and the feature into its low bits."""
    starts, ends, word_offsets = find_true_spans(codes != 0, offsets)
    word_features = (hash_spans(codes, starts, ends) >> (64 - _FEATURE_BITS)).astype(
        np.uint32
    )
    keys = [
        offsets_to_parent_indices(word_offsets, np.uint32) << _FEATURE_BITS
        | word_features
    ]

    prev_codes = np.roll(codes, 1)
    next_codes = np.roll(codes, -1)
    letter_indices = np.flatnonzero(codes)
    prev_codes[starts], next_codes[ends - 1] = 0, 0
    row_bits = (
        offsets_to_parent_indices(offsets, np.uint32)[letter_indices] << _FEATURE_BITS
    )
    ngram_hashes = np.ones(len(letter_indices), np.uint32)
    for context_codes in (codes, prev_codes, next_codes):
        ngram_hashes = (
            ngram_hashes ^ ngram_hashes >> 15 ^ context_codes[letter_indices]
        ) * _HASH_MULTIPLIER
        keys.append(row_bits | ngram_hashes >> (32 - _FEATURE_BITS))

    keys = np.sort(np.concatenate(keys))
    run_offsets = find_run_offsets(keys)
    return keys[run_offsets[:-1]].astype(np.int64), np.diff(run_offsets)


def _collect_examples(batches: Batches) -> dict[str, list[_Example]]:
    examples: dict[str, list[_Example]] = {}
    for chunk in iter_chunks(batches):
        rows, features, values = _vectorize_texts(chunk["text"])
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        features = features.astype(np.int32)
        values = values.astype(np.float32)
        for language, (start, end) in zip(
            chunk["lang"].to_pylist(), pairwise(offsets), strict=True
        ):
            if end > start:
                examples.setdefault(language, []).append(
                    (features[start:end], values[start:end])
                )
    return examples


def _predict_all(texts: pa.Array, broadcast_model: Broadcast) -> pa.Array:
    chunks = iter_chunks([pa.record_batch({"text": texts})])
    return pa.concat_arrays(
        [_predict(chunk["text"], broadcast_model.value) for chunk in chunks]
    )


def _predict(texts: pa.Array, model: list[LanguageFamilyModel]) -> pa.Array:
    num_texts = len(texts)
    vectors = _vectorize_texts(texts)
    labels = np.full(num_texts, UNDETERMINED, object)
    scores = np.zeros(num_texts)
    margins = np.array(
        [_compute_margins(family.against_rest, *vectors, num_texts) for family in model]
    )
    has_letters = np.bincount(vectors[0], minlength=num_texts) > 0
    for family_index, family in enumerate(model):
        in_family = has_letters & (margins.argmax(axis=0) == family_index)
        entry_mask = in_family[vectors[0]]
        language_indices, confidence = _vote_one_vs_one(
            family, [array[entry_mask] for array in vectors], num_texts
        )
        labels[in_family] = np.array(family.languages, object)[
            language_indices[in_family]
        ]
        scores[in_family] = (
            _margins_to_confidence(margins[family_index] - _KNOWN_LANGUAGE_MARGIN)
            * confidence
        )[in_family]
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), scores], ["language", "score"]
    )


def _vote_one_vs_one(
    family: LanguageFamilyModel, vectors: list[np.ndarray], num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each text's top-voted language and the confidence of that language's smallest pairwise margin."""
    num_languages = len(family.languages)
    margins = np.zeros((num_texts, num_languages, num_languages))
    for (i, j), weights in family.duels.items():
        margins[:, i, j] = _compute_margins(weights, *vectors, num_texts)
        margins[:, j, i] = -margins[:, i, j]
    language_indices = (
        (margins > 0).sum(axis=2) + np.tanh(margins.sum(axis=2) / num_languages) / 2
    ).argmax(axis=1)
    margins[:, range(num_languages), range(num_languages)] = np.inf
    return language_indices, _margins_to_confidence(
        margins[np.arange(num_texts), language_indices].min(axis=1)
    )


def _compute_margins(
    weights: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    return np.bincount(rows, weights[features] * values, num_texts)


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-_CONFIDENCE_SLOPE * margins))
