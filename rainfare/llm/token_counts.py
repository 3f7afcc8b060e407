"""Count tokens using a cache keyed by content digest and tokenizer version digest."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.batches import Batches, iter_chunks, map_batches
from rainfare.llm.tables import store, text_or_empty
from rainfare.llm.tokenizer import ENCODING_CHUNK_BYTES, Vocabulary, encoder_for
from rainfare.operators.keyed import join_skewed
from rainfare.sinks import folders
from rainfare.sinks.workspace import drop_materialized

_CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


class CountCache:
    """An append-only Parquet table of token counts, partitioned by tokenizer digest.

    Each entry depends only on its key, so entries left by a partially failed append are still valid, and duplicate
    entries are harmless.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def read(self, vocabulary: Vocabulary) -> DataFrame:
        """Return the cached ``content_digest`` and ``n_tokens`` entries for this tokenizer version."""
        if not folders.exists(self._spark, self._partition(vocabulary)):
            return self._spark.range(0).selectExpr(
                "binary(NULL) AS content_digest", "id AS n_tokens"
            )
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(
            self._partition(vocabulary)
        )

    def append(self, vocabulary: Vocabulary, entries: DataFrame) -> None:
        """Append token counts computed with this tokenizer version."""
        entries.write.mode("append").parquet(self._partition(vocabulary))

    def _partition(self, vocabulary: Vocabulary) -> str:
        return f"{self._path}/tokenizer_digest={vocabulary.digest}"


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache: CountCache,
    normalize: Callable[[Column], Column] = F.make_valid_utf8,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``n_bytes`` of its text, and the ``n_tokens`` of that text after ``normalize``.

    Only distinct texts missing from the cache are tokenized, each in full, and their counts are cached before this
    returns. The default normalization only repairs invalid UTF-8, so counts match the tokenizer library exactly.
    Stronger normalization, such as unifying line endings, lets more texts share a cache entry.

    Null and empty texts have zero bytes and zero tokens. Rows with null ids and duplicate rows are preserved. Empty
    input gives empty output and leaves the cache unchanged. Other columns are ignored.
    """
    normalized_text = normalize(text_or_empty())
    digest = F.unhex(F.sha2(normalized_text, 256)).alias("content_digest")
    digests = store(
        docs.select(
            "doc_id",
            F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            digest,
        )
    )
    cache_misses = store(
        digests.select("content_digest")
        .distinct()
        .join(cache.read(vocabulary), "content_digest", "anti")
    )
    if not cache_misses.isEmpty():
        # With few misses, the join filters the scan before any shuffle. With many, it reuses the deduplication shuffle.
        distinct_texts = docs.groupBy(digest).agg(
            F.first(normalized_text).alias("text")
        )
        uncached_texts = distinct_texts.join(cache_misses, "content_digest", "semi")
        cache.append(
            vocabulary,
            map_batches(uncached_texts, _count, _CACHE_SCHEMA, vocabulary=vocabulary),
        )
    drop_materialized(cache_misses)
    counts = (
        cache.read(vocabulary)
        .groupBy("content_digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return join_skewed(digests, counts, ["content_digest"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _count(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for chunk in iter_chunks(batches, max_bytes=ENCODING_CHUNK_BYTES):
        _, offsets = encoder_for(vocabulary).encode(chunk["text"])
        yield pa.record_batch(
            {"content_digest": chunk["content_digest"], "n_tokens": np.diff(offsets)}
        )
