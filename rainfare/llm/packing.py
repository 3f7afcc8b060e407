"""Pack lexically related documents into training sequences using BM25 retrieval.

The corpus is tokenized once, and the token ids serve as the terms of a BM25 index. Document frequencies and mean
document length are computed over the whole corpus. The index is partitioned into shards of bounded size, with MinHash
routing keys sending similar documents to the same shard. Within a shard, a seed document queries the inverted index,
and the top-scoring unused documents fill its window. A document that overflows the window is split and its remainder
seeds the next one, so only the last sequence of a shard needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from rainfare.llm.batches import (
    Batches,
    to_binary_array,
    iter_chunks,
    flatten_bytes,
    map_batches,
    map_groups,
)
from rainfare.llm.tables import (
    valid_utf8_text,
    find_duplicate_hashes,
    store,
    rehash_duplicates,
    with_start_positions,
)
from rainfare.llm.tokenizer import ENCODING_CHUNK_BYTES, Vocabulary, encoder_for

# BM25 parameters for term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# MinHash values per routing key and bits per value. These cap the routing table at 65,536 rows.
_ROUTE_HASHES, _ROUTE_BITS = 4, 4

# Fixed per-document overhead in tokens, which limits the number of tiny documents in a shard.
_DOCUMENT_LOAD = 32

# Terms in more than 1/N of a shard's documents use dense weight vectors, which are faster to sum than posting lists.
_DENSE_TERM_DIVISOR = 16

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 2048,
    shard_tokens: int = 2**21,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per document piece.

    Each document is tokenized in full and terminated with ``end_id``, giving ``doc_tokens`` tokens, each of which
    belongs to exactly one piece. A piece holds ``length`` tokens beginning at ``start``, encoded in ``token_ids`` as
    little-endian uint32, and is placed at ``offset`` in ``sequence_id``. Queries use all terms of the seed document.
    The result does not depend on partitioning.

    Null or empty texts produce only ``end_id``, and long texts span multiple sequences. Ties are broken by ascending
    id, with nulls last. Duplicate rows are each packed. Empty input produces empty output. Other columns are ignored.
    """
    if min(window, shard_tokens) < 1 or end_id < 0:
        raise ValueError(
            "window and shard_tokens must be at least 1, and end_id at least 0"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", "text").alias("draw"),
        valid_utf8_text(),
    )
    schema = "doc_id long, draw long, route long, tokens long, ids binary, terms long"
    encoded = store(
        map_batches(
            texts, _tokenize_batches, schema, vocabulary=vocabulary, end_id=end_id
        )
    )

    # Get the vocabulary size from the tasks, since loading a tokenizer takes many times its file size in memory.
    num_docs, mean_length, vocab_size = encoded.selectExpr(
        "count(*)", "avg(tokens)", "coalesce(max(terms), 1)"
    ).first()
    id_type = _choose_id_dtype(vocab_size)
    partial_counts = map_batches(
        encoded.select("ids"),
        _count_document_frequencies,
        "term long, holders long",
        terms=vocab_size,
        id_type=id_type,
    )
    total_counts = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.bincount(
        total_counts["term"].to_numpy(), total_counts["holders"].to_numpy(), vocab_size
    )
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)

    ranking = {"rarity": idf, "mean_length": mean_length}
    sharded = _with_shards(encoded, shard_tokens).select(
        "shard", "doc_id", "draw", "ids"
    )
    return map_groups(
        sharded,
        ["shard"],
        _pack_shard,
        _PIECE_SCHEMA,
        window=window,
        id_type=id_type,
        **ranking,
    )


class ShardIndex:
    """A BM25 inverted index over the documents of one shard, using corpus-wide IDF weights (``rarity``)."""

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        rarity: np.ndarray,
        mean_length: float,
    ) -> None:
        self._documents = len(offsets) - 1
        rows, self._terms, term_freqs = _compute_term_frequencies(
            ids, offsets, len(rarity)
        )
        length_norm = K1 * (1 - B + B * np.diff(offsets) / mean_length)
        weights = (
            rarity[self._terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[rows])
        )
        self._term_offsets = np.searchsorted(rows, np.arange(len(offsets)))

        doc_freqs = np.bincount(self._terms)
        self._is_dense = doc_freqs * _DENSE_TERM_DIVISOR > self._documents
        self._dense_numbers, dense_mask = (
            np.cumsum(self._is_dense) - 1,
            self._is_dense[self._terms],
        )
        self._dense_weights = np.zeros(
            (self._is_dense.sum(), self._documents), np.float32
        )
        self._dense_weights[
            self._dense_numbers[self._terms[dense_mask]], rows[dense_mask]
        ] = weights[dense_mask]

        posting_order = np.flatnonzero(~dense_mask)[
            np.argsort(self._terms[~dense_mask], kind="stable")
        ]
        self._posted_rows = rows[posting_order]
        self._posted_weights = weights[posting_order]
        self._lengths = np.where(self._is_dense, 0, doc_freqs)
        self._starts = lengths_to_offsets(self._lengths)

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return the BM25 score of every document, using all terms of ``seed_doc`` as the query."""
        query = self._terms[
            self._term_offsets[seed_doc] : self._term_offsets[seed_doc + 1]
        ]
        postings = concat_ranges(self._starts[query], self._lengths[query])
        sparse_scores = np.bincount(
            self._posted_rows[postings], self._posted_weights[postings], self._documents
        )
        return sparse_scores + self._dense_weights[
            self._dense_numbers[query[self._is_dense[query]]]
        ].sum(axis=0)


def fill_windows(index: ShardIndex, lengths: list[int], window: int) -> Iterator[int]:
    """Yield document indices in packing order, filling each window with a seed and its top-scoring unused matches."""
    used_mask = np.zeros(len(lengths))
    remaining = len(lengths)
    filled_tokens = 0
    seed_doc = None
    while remaining:
        scores = (
            used_mask.copy() if seed_doc is None else index.scores(seed_doc) + used_mask
        )
        while remaining:
            best_doc = int(scores.argmax())
            yield best_doc
            scores[best_doc] = used_mask[best_doc] = -np.inf
            remaining = remaining - 1
            filled_tokens = filled_tokens + lengths[best_doc]
            if seed_doc is None or filled_tokens >= window:
                filled_tokens %= window
                seed_doc = best_doc if filled_tokens else None
                break


def _choose_id_dtype(terms: int) -> np.dtype:
    return np.dtype("<u2" if terms <= 2**16 else "<u4")


def _tokenize_batches(batches: Batches, vocabulary: Vocabulary, end_id: int) -> Batches:
    encoder = encoder_for(vocabulary)
    vocab_size = max(encoder.size, end_id + 1)
    column_names = ["doc_id", "draw", "route", "tokens", "ids", "terms"]
    for chunk in iter_chunks(batches, max_bytes=ENCODING_CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids.astype(_choose_id_dtype(vocab_size)), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        columns = [
            _compute_routing_keys(ids, offsets),
            np.diff(offsets),
            to_binary_array(ids, offsets),
            np.full(len(chunk), vocab_size),
        ]
        yield pa.record_batch([chunk["doc_id"], chunk["draw"], *columns], column_names)


def _compute_routing_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    routing_keys = np.zeros(len(offsets) - 1, np.int64)
    for hash_index in range(_ROUTE_HASHES):
        hashes = mix64(
            np.arange(int(ids.max()) + 1) * _ROUTE_HASHES + hash_index
        ).astype(np.uint32)
        routing_keys = (
            routing_keys << _ROUTE_BITS
            | np.minimum.reduceat(hashes[ids], offsets[:-1]) % 2**_ROUTE_BITS
        )
    return routing_keys


def _compute_term_frequencies(
    ids: np.ndarray, offsets: np.ndarray, terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of document index, term and term frequency, sorted by document and then by term."""
    term_bits = (terms - 1).bit_length()
    keys = np.sort(
        offsets_to_parent_indices(
            offsets, np.uint32 if len(offsets) << term_bits < 2**32 else np.uint64
        )
        << term_bits
        | ids
    )
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    return (
        (keys >> term_bits).astype(np.int64),
        (keys & (2**term_bits - 1)).astype(ids.dtype),
        np.diff(run_offsets),
    )


def _unpack_token_ids(
    column: pa.Array | pa.ChunkedArray, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    return data.view(id_type), offsets // id_type.itemsize


def _count_document_frequencies(
    batches: Batches, terms: int, id_type: np.dtype
) -> Batches:
    doc_freqs = np.zeros(terms, np.int64)
    for chunk in iter_chunks(batches, "ids"):
        doc_freqs += np.bincount(
            _compute_term_frequencies(*_unpack_token_ids(chunk["ids"], id_type), terms)[
                1
            ],
            minlength=terms,
        )
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )


def _with_shards(encoded: DataFrame, shard_tokens: int) -> DataFrame:
    """Assign equal-sized shards by cumulative load over routing keys. Hot keys and duplicate rows can span shards."""
    load = F.sum(F.least("tokens", F.lit(shard_tokens)) + _DOCUMENT_LOAD).alias("load")
    routing_table = with_start_positions(
        encoded.groupBy("route").agg(load), "route", "load"
    )
    shard = F.expr(f"(position + pmod(draw, load)) div {shard_tokens}")
    rehashed = rehash_duplicates(encoded, find_duplicate_hashes(encoded))
    return rehashed.join(F.broadcast(routing_table), "route").withColumn("shard", shard)


def _pack_shard(
    docs: pa.Table, window: int, id_type: np.dtype, **ranking: object
) -> pa.Table:
    docs = docs.sort_by([("doc_id", "ascending"), ("draw", "ascending")])
    ids, offsets = _unpack_token_ids(docs["ids"], id_type)
    lengths = np.diff(offsets)
    order = np.array(
        list(
            fill_windows(ShardIndex(ids, offsets, **ranking), lengths.tolist(), window)
        )
    )

    stream = np.concatenate(
        [ids[offsets[row] : offsets[row + 1]] for row in order], dtype="<u4"
    )
    stream_offsets = lengths_to_offsets(lengths[order])
    piece_offsets = np.union1d(stream_offsets, np.arange(0, len(stream), window))
    doc_ranks = np.searchsorted(stream_offsets, piece_offsets[:-1], "right") - 1
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(order[doc_ranks]),
            "start": piece_offsets[:-1] - stream_offsets[doc_ranks],
            "length": np.diff(piece_offsets),
            "doc_tokens": lengths[order[doc_ranks]],
            "sequence_id": (docs["shard"][0].as_py() << 32)
            + piece_offsets[:-1] // window,
            "offset": piece_offsets[:-1] % window,
            "token_ids": to_binary_array(stream, piece_offsets),
        }
    )
