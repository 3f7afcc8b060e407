"""Queries that run each corpus operator on a full table in a data directory and return a compact summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.decontamination import with_leaks
from rainfare.llm.embedding_dedup import link_near_duplicates
from rainfare.llm.jaccard_join import find_similar_components
from rainfare.llm.language import fit_language_model, identify_languages
from rainfare.llm.line_dedup import remove_repeated_lines
from rainfare.llm.packing import pack_by_retrieval
from rainfare.llm.pii import find_personal_data
from rainfare.llm.pii_spans import HIGH_CONFIDENCE_KINDS
from rainfare.llm.sharding import record_size, write_shards
from rainfare.llm.shingles import Similarity
from rainfare.llm.substring_dedup import remove_repeated_substrings
from rainfare.llm.tables import text_or_empty
from rainfare.llm.token_counts import CountCache, count_tokens
from rainfare.llm.tokenizer import Vocabulary
from rainfare.sinks.workspace import new_working_folder
from rainfare.sources.catalog import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shuffled shards balanced by row count, and return each document's shard and slot."""
    return write_shards(
        _documents(spark, data_dir), new_working_folder(spark, "shards"), shards=24
    ).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    docs = _documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines within edit distance 2 of an earlier line."""
    return remove_repeated_lines(_documents(spark, data_dir).select("doc_id", "text"))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier, and summarize the removed and kept bytes per document."""
    deduplicated = remove_repeated_substrings(
        _documents(spark, data_dir), min_length=100
    )
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences using the word-level vocabulary, with a checksum per segment."""
    segments = pack_by_retrieval(
        docs, Vocabulary.load("word_bpe_49k.json"), end_id=1, window=2048
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into training sequences and return each segment's position."""
    return pack_training_sequences(_documents(spark, data_dir)).drop("token_ids")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's byte-level tokens, starting from an empty cache, and flag documents over 512 tokens."""
    cache = CountCache(spark, new_working_folder(spark, "token-counts"))
    counts = count_tokens(
        _documents(spark, data_dir), Vocabulary.load("byte_bpe_50k.json"), cache
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings linked by cosine similarity >= 0.93, and flag the first in each cluster as kept."""
    components = link_near_duplicates(
        spark.read.parquet(table_path(data_dir, "embeddings")), cosine=0.93
    )
    return components.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have Jaccard similarity >= 0.9."""
    return find_similar_components(
        _documents(spark, data_dir), Similarity(words=3, threshold=0.9)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and return the location of its closest match."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    best_match = F.get("leaks", 0)
    return with_leaks(_documents(spark, data_dir), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "similarity", "start", "end")
        ),
    )
