"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result is materialized in
the shared workspace, so losing an executor only requires recomputing the current stage. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.decontamination import drop_contaminated
from rainfare.llm.jaccard_join import drop_near_duplicates
from rainfare.llm.language import fit_language_model, filter_identified_languages
from rainfare.llm.line_dedup import remove_repeated_lines
from rainfare.llm.queries import pack_training_sequences
from rainfare.llm.shingles import Similarity
from rainfare.llm.tables import store, flatten_doc_struct
from rainfare.session import build_session
from rainfare.sinks.workspace import drop_materialized
from rainfare.sources.catalog import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents that match no known language.

    Documents whose text is null, empty or has no letters are dropped. Duplicate rows and documents without a label or
    id are classified by their text as usual. If there are no labels, every document containing a letter is kept.
    """
    return filter_identified_languages(docs, fit_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents that lose all their lines.

    ``n_chars`` is recomputed when the text changes. Null and blank texts are kept. Null ids sort last, and rows with
    the same id and text get the same result.
    """
    deduped = remove_repeated_lines(
        docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("doc.n_chars")
    )
    return flatten_doc_struct(
        deduped.filter("n_removed = 0 OR n_removed < n_lines"),
        text=F.col("text"),
        n_chars=n_chars,
    )


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are clustered by Jaccard similarity of five-word shingles, with a threshold of 0.8. Null ids sort last,
    and duplicate rows are reduced to one. Null and blank texts are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, Similarity(words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of related texts, returning one row per segment.

    A null or empty text produces only the end-of-document token.
    """
    return pack_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_similar_documents),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequence segments."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs, previous_docs = store(stage(spark, docs, sf_dir)), docs
        drop_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces of the sequences")
    paths = parser.parse_args()
    run(build_session("corpus-pipeline"), paths.data).write.parquet(paths.output)
