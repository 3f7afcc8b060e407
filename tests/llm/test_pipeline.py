import threading

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rainfare.llm.tables import store
from tests.llm.corpus import (
    edge_case_rows,
    generate_text,
    replace_words,
    read_stored_documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, collect_values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic benchmark item for the tests.
BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def run_stages(spark, rows: list[tuple], data_dir: str) -> list:
    labelled_rows = [
        (doc_id, text, doc_id and "en", None, text and len(text) or None)
        for doc_id, text in rows
    ]
    results = [
        store(with_colliding_columns(make_df(spark, DOCUMENTS_SCHEMA, labelled_rows)))
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    footer = "All rights are reserved by the people who wrote this page."
    rows = [
        (1, f"{generate_text(1, 200)}\n{footer}"),
        (2, "1234 5678"),
        (3, f"{generate_text(3, 200)}\n{footer.replace('page', 'pages')}"),
        (4, generate_text(1, 200)),
        (5, replace_words(generate_text(1, 200), 50, 150)),
        (6, f"{generate_text(6, 200)} {replace_words(BENCHMARK_ITEM, 10)}"),
        (7, generate_text(7, 200)),
    ]

    results = run_stages(spark, rows, data_dir)

    doc_ids_by_stage = [set(collect_values(result, "doc_id")) for result in results]
    assert doc_ids_by_stage == [
        {1, 3, 4, 5, 6, 7},
        {1, 3, 5, 6, 7},
        {1, 3, 6, 7},
        {1, 3, 7},
        {1, 3, 7},
    ]
    assert collect_rows(results[3].filter("doc_id = 3"), "text", "n_chars") == [
        (generate_text(3, 200), len(generate_text(3, 200)))
    ]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_and_empty_input(spark, data_dir, rows):
    packed_df = run_stages(spark, rows, data_dir)[-1]

    assert sorted(collect_values(packed_df.filter("start = 0"), "doc_id")) == (
        rows and [-(2**63), 4, 5, 6, 7, 7]
    )


def test_all_stages_handle_invalid_utf8(spark, data_dir):
    # Deliberately append an invalid UTF-8 byte to the synthetic text.
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, generate_text(1, 50), "en", None, None)]
    )
    docs = docs.withColumn("text", F.expr("text || string(X'FF')"))

    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, data_dir))

    assert collect_values(docs, "doc_id") == [1]


@pytest.fixture(scope="module")
def pieces(spark, small) -> list[tuple]:
    return collect_rows(corpus_pipeline.run(spark, small.folder))


def test_packs_most_documents_of_typical_corpus(small, pieces):
    assert (
        0.75
        < len({doc_id for doc_id, *_ in pieces}) / len(read_stored_documents(small))
        < 1
    )


def test_lost_shuffle_output_is_recomputed_with_identical_results(spark, small, pieces):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.sparkContext._jsc.sc().env().executorId()
    failure_timers = [
        threading.Timer(seconds, tracker.removeOutputsOnExecutor, [executor_id])
        for seconds in (1, 2, 3)
    ]

    for timer in failure_timers:
        timer.start()
    recomputed_rows = collect_rows(corpus_pipeline.run(spark, small.folder))
    for timer in failure_timers:
        timer.join()

    assert_same_rows(recomputed_rows, pieces)
