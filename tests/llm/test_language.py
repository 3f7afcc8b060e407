import zlib

import pytest
from pyspark.sql import functions as F

from rainfare.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from rainfare.llm.queries import document_languages
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_stored_documents,
    with_colliding_columns,
)
from tests.support import (
    assert_same_rows,
    measure_result_bytes,
    executed_plan,
    make_df,
    collect_rows,
    collect_values,
)

# Synthetic languages labelled with real language codes. The first three share all but two syllables.
COMMON_SYLLABLES = "la de que os ar men to ri ca no".split()
SYLLABLES_BY_LANGUAGE = {
    "es": [*COMMON_SYLLABLES, "ción", "ña"],
    "pt": [*COMMON_SYLLABLES, "ção", "nha"],
    "it": [*COMMON_SYLLABLES, "zio", "gna"],
    "de": "sch ung ei ber keit zu ach".split(),
    "xx": "да не ско ва ли жу".split(),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_rows(seed: str, num_words: int) -> list[tuple]:
    texts = [
        (generate_text((seed, lang, n), num_words, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(60)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "de"), (-1, "123", "digits"), (-2, "unlabelled", None)]
    return fit_language_model(
        with_colliding_columns(
            make_df(
                spark, LABELLED_SCHEMA, make_labelled_rows("train", 80) + invalid_rows
            )
        )
    )


def test_held_out_documents_are_identified(spark, medium):
    labels = {doc_id: lang for doc_id, _, lang in read_stored_documents(medium, "lang")}

    predictions = collect_rows(document_languages(spark, medium.folder))

    assert sorted(row[:2] for row in predictions) == [
        (id_, zlib.crc32(str(id_).encode()) % 3 == 1) for id_ in sorted(labels)
    ]
    correct = [
        labels[doc_id] == language
        for doc_id, held_out, language, _ in predictions
        if held_out
    ]
    assert sum(correct) / len(correct) > 0.98
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_held_out_labels_do_not_leak_into_predictions(spark, small, tmp_path):
    corrupted_lang = F.expr("if(crc32(string(doc_id)) % 3 = 1, 'wrong', lang)")
    docs = spark.read.parquet(f"{small.folder}/documents.parquet")
    docs.withColumn("lang", corrupted_lang).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert_same_rows(
        document_languages(spark, str(tmp_path)),
        document_languages(spark, small.folder),
    )


def test_pairwise_classifiers_distinguish_similar_languages(spark, model):
    predictions_df = identify_languages(
        make_df(spark, LABELLED_SCHEMA, make_labelled_rows("test", 40)), model
    )

    assert [(family.languages, len(family.duels)) for family in model] == [
        (("de",), 0),
        (("es", "it", "pt"), 3),
        (("xx",), 0),
    ]
    assert predictions_df.filter("lang != lang_pred").count() <= 2
    assert "Exchange" not in executed_plan(predictions_df)


def test_fit_collects_weights_but_not_training_data(spark):
    rows = [
        (n, generate_text(n, 300, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(["de", "es"] * 500)
    ]
    docs = make_df(spark, LABELLED_SCHEMA, rows).repartition(3)
    model = []

    collected_bytes = measure_result_bytes(
        spark, lambda: model.extend(fit_language_model(docs))
    )

    assert [family.languages for family in model] == [("de",), ("es",)]
    weight_bytes = sum(family.against_rest.nbytes for family in model)
    assert weight_bytes <= collected_bytes < 2 * weight_bytes


def test_fit_returns_empty_model_for_texts_without_letters(spark):
    assert (
        fit_language_model(
            make_df(spark, LABELLED_SCHEMA, [(1, "123", "de"), (2, None, "es")])
        )
        == []
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 3000, SYLLABLES_BY_LANGUAGE['xx'])} {generate_text(2, 120_000, SYLLABLES_BY_LANGUAGE['de'])}"

    assert collect_values(
        identify_languages(documents(spark, [(1, text)]), model), "lang_pred"
    ) == ["de"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        with_colliding_columns(documents(spark, [*edge_case_rows(), (9, "12 ¾ ?")])),
        model,
    )

    assert predictions_df.count() == len(edge_case_rows()) + 1
    undetermined_df = predictions_df.filter("lang_pred = 'und'").select(
        "doc_id", "score", "verdict"
    )
    assert_same_rows(
        undetermined_df, [(doc_id, 0.0, "extra") for doc_id in (1, 2, 3, 9, None)]
    )


def test_filter_drops_unknown_scripts_and_preserves_remaining_rows(spark, model):
    rows = [
        (1, generate_text(1, 30, SYLLABLES_BY_LANGUAGE["de"])),
        (2, "これは日本語の文章です"),
        (3, "42"),
        (4, None),
    ]
    docs = with_colliding_columns(documents(spark, rows))

    assert_same_rows(
        filter_identified_languages(docs, model), docs.filter("doc_id = 1")
    )
    assert_same_rows(filter_identified_languages(docs, []), docs.filter("doc_id <= 2"))


def test_handles_unlabelled_and_empty_input(spark, model):
    docs = make_df(spark, LABELLED_SCHEMA, [(1, "some words", None)])

    assert fit_language_model(docs) == fit_language_model(docs.limit(0)) == []
    assert collect_rows(identify_languages(docs, []), "lang_pred", "score") == [
        ("und", 0.0)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_single_language_model_predicts_that_language_for_any_text_with_letters(spark):
    docs = make_df(
        spark, LABELLED_SCHEMA, [(1, generate_text(1, 30), "en"), (2, "日本", None)]
    )

    assert collect_values(
        identify_languages(docs, fit_language_model(docs)), "lang_pred"
    ) == ["en", "en"]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="classifiers"):
        fit_language_model(
            make_df(
                spark,
                LABELLED_SCHEMA,
                [(doc_id, "text", str(doc_id)) for doc_id in range(600)],
            )
        )
