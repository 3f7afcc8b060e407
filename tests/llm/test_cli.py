import pytest

from rainfare.llm.cli import main
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, make_df, collect_rows

# The email address is synthetic test data.
TEXTS = [
    generate_text(1, 40),
    generate_text(1, 40),
    generate_text(2, 40),
    "write to ann@example.org",
]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> str:
    lake_dir = tmp_path_factory.mktemp("lake")
    tables = {
        "docs": (
            "doc_id long, text string, lang string",
            [(doc_id, text, "xx") for doc_id, text in enumerate(TEXTS)],
        ),
        "items": ("item_id long, text string", [(7, TEXTS[2])]),
        "vectors": (
            "vec_id long, embedding array<float>, label int",
            [(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1)],
        ),
    }
    for table_name, (schema, rows) in tables.items():
        make_df(spark, schema, rows).write.parquet(f"{lake_dir}/{table_name}")
    return str(lake_dir)


@pytest.mark.parametrize(
    ("command", "summary", "expected"),
    [
        ("shard {lake}/docs --shards 2", "shard * 10 + slot", [0, 1, 10, 11]),
        ("languages {lake}/docs --labelled {lake}/docs", "lang_pred", ["xx"] * 4),
        (
            "personal-data {lake}/docs",
            "array_join(spans.kind, ',')",
            ["", "", "", "email"],
        ),
        ("dedup-lines {lake}/docs", "text", [TEXTS[0], "", *TEXTS[2:]]),
        (
            "dedup-substrings {lake}/docs --min-length 50",
            "string(kept)",
            [TEXTS[0], "", *TEXTS[2:]],
        ),
        ("dedup-documents {lake}/docs", "doc_id", [0, 2, 3]),
        ("link-embeddings {lake}/vectors --cosine 0.7", "component_id", [0, 0]),
        ("decontaminate {lake}/docs --benchmark {lake}/items", "doc_id", [0, 1, 3]),
        (
            "token-counts {lake}/docs --tokenizer byte_bpe_50k.json --cache {lake}/cache",
            "n_bytes",
            [*map(len, TEXTS)],
        ),
        (
            "pack {lake}/docs --tokenizer word_bpe_49k.json --end-id 1 --window 16",
            "max(offset + length)",
            [16],
        ),
    ],
)
def test_each_command_writes_expected_output(
    spark, lake, tmp_path, command, summary, expected
):
    main([*(arg.format(lake=lake) for arg in command.split()), f"{tmp_path}/out"])

    output_df = spark.read.parquet(f"{tmp_path}/out").selectExpr(
        f"{summary} AS summary"
    )
    assert_same_rows(output_df, [(value,) for value in expected])


def test_rejects_existing_output_without_overwriting(spark, lake):
    with pytest.raises(SystemExit, match="2"):
        main(["dedup-lines", f"{lake}/docs", f"{lake}/items"])

    assert collect_rows(spark.read.parquet(f"{lake}/items")) == [(7, TEXTS[2])]
