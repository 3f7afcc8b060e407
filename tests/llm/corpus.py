"""Builders for small test corpora. All generated text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import DuckDBTables, make_df

SYLLABLES = "ba ke li mo nu pra sti tho vel wen xa yor zum".split()

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = """
    id variant doc row key node hash line lines number place first draw bucket shard slot score lang_pred verdict size
    n_lines n_removed staying leaks spans start length count tile leader copies kept content_digest n_tokens""".split()


def generate_text(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, salt: object = "") -> str:
    """Replace the words at the given positions with generated tokens."""
    return " ".join(
        f"new{salt}x{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("extra") for name in [*COLLIDING_COLUMNS, "a.b"]}
    )


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, very long and non-ASCII texts; null, duplicate and extreme IDs; and a duplicate row."""
    shared_text = generate_text("shared", 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\n"),
        (4, "\n".join(generate_text(line, 400) for line in range(100))),
        (5, "çà 😀 日本語 İß\r\n" * 30),
        (6, shared_text),
        (6, shared_text),
        (7, generate_text("one", 40)),
        (7, generate_text("other", 40)),
        (None, shared_text),
        (None, None),
        (-(2**63), "x"),
        (2**62, shared_text),
    ]


def read_stored_documents(tables: DuckDBTables, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{tables.folder}/documents.parquet", columns=["doc_id", "text", *columns]
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
