"""Remove every long substring that occurred earlier in the corpus, using a distributed sparse suffix array.

A *window* is ``min_length`` consecutive bytes of a document. Its *anchor* is its minimizer, the short substring with
the smallest hash, so identical windows have the same anchor at the same offset. A *stretch* is a run of consecutive
windows sharing an anchor. Only the suffixes at anchors are sorted (about 1 in 35), but the result is exact:

1. If an anchor occurs only once in the corpus, all its windows are unique. The other stretches are candidates.
2. Candidates are extracted, deduplicated to their earliest occurrence, and bucketed by anchor.
3. Tasks deep-shallow sort the suffixes at the anchors, forwards and backwards. The two longest common prefix (LCP)
   arrays identify groups of identical windows, and each group's first occurrence goes into the ``fresh`` column.
4. Candidate windows that are not first occurrences are removed. Duplicates are never joined to their originals.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_byte_windows,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    find_true_spans,
)
from rainfare.llm.batches import (
    Batches,
    to_binary_array,
    iter_chunks,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    map_batches,
    rebatch_by_key,
)
from rainfare.llm.suffix_sort import sort_suffixes
from rainfare.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    add_salt,
    store,
    text_or_empty,
    filter_duplicate_keys,
)
from rainfare.sinks.workspace import drop_materialized

_ANCHOR_BYTES = 32
_WINDOWS_PER_BLOCK = 2**16
_STRETCHES_PER_BATCH = 8192

# A stretch is packed into one long: its start offset, its window count, and its lead (bytes before the anchor).
_FIELD_RADIX = 2**12

# Stored in the lead field to mark windows already known to duplicate earlier ones.
_REPEAT_SENTINEL = _FIELD_RADIX - 1

_POSITION_KEYS = [*DOCUMENT_KEY_COLUMNS, "start"]
_RESULT_SCHEMA = (
    "doc_id long, kept binary, removed array<struct<start: long, end: long>>"
)


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 100, bucket_size: int = 2048
) -> DataFrame:
    """Return each row's ``doc_id``, the ``kept`` UTF-8 bytes of its text, and the maximal ``removed`` byte spans.

    A byte is removed if it is part of a ``min_length``-byte substring that also starts earlier, either under a smaller
    ``doc_id`` or in the same document. Substrings may overlap, never cross documents, and are matched against the
    original input. A span boundary may split a multi-byte character. An anchor with more than ``bucket_size`` distinct
    stretches is split into single windows that are distributed across the cluster; this never changes the result.

    Null texts are treated as empty, and texts shorter than ``min_length`` are unchanged. Long texts are read in blocks.
    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text count
    as one document and all get its result. Empty input gives empty output. Other columns are ignored.
    """
    if not 8 <= min_length < _FIELD_RADIX:
        raise ValueError(f"min_length must be at least 8 and below {_FIELD_RADIX}")
    sizes = {
        "window": min_length,
        "anchor": min(_ANCHOR_BYTES, max(min_length // 16, 1) * 8),
    }
    texts = docs.select(
        F.col("doc_id").cast("long"),
        *document_key(),
        text_or_empty().cast("binary").alias("text"),
    )
    schema = "key long, id long, variant int, stretch long, salt int"
    duplicate_anchors = filter_duplicate_keys(
        map_batches(texts.drop("doc_id"), _find_anchors, schema, **sizes)
    )
    candidates = store(
        duplicate_anchors.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.collect_set("stretch").alias("suspect")
        )
    )

    schema = "piece binary, lead long, id long, variant int, start long"
    spans = map_batches(
        texts.drop("doc_id").join(candidates, DOCUMENT_KEY_COLUMNS),
        _extract_candidate_spans,
        schema,
        window=min_length,
    )
    deduplicated = spans.groupBy("piece", "lead").agg(
        F.min(F.struct(*_POSITION_KEYS)).alias("first")
    )
    bucket = F.xxhash64(
        F.substring("piece", F.col("lead").cast("int") + 1, sizes["anchor"])
    ).alias("bucket")
    distinct_spans = store(deduplicated.select(bucket, "piece", "lead", "first.*"))

    skewed_buckets = store(
        distinct_spans.groupBy("bucket").count().filter(F.col("count") > bucket_size)
    )
    partitioned = distinct_spans.join(skewed_buckets, "bucket", "anti").repartition(
        F.hash("bucket")
    )
    sorted_spans = partitioned.sortWithinPartitions(
        "bucket", *DOCUMENT_KEY_COLUMNS, F.col("start") + F.col("lead")
    )
    first_seen = map_batches(
        sorted_spans,
        _find_first_occurrences,
        "id long, variant int, stretch long",
        **sizes,
    )
    first_seen = first_seen.union(
        _deduplicate_single_windows(
            distinct_spans.join(skewed_buckets, "bucket", "semi"), min_length
        )
    )
    first_seen = store(
        first_seen.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.collect_list("stretch").alias("fresh")
        )
    )
    drop_materialized(distinct_spans, skewed_buckets)

    annotated = (
        texts.join(candidates, DOCUMENT_KEY_COLUMNS, "left")
        .join(first_seen, DOCUMENT_KEY_COLUMNS, "left")
        .drop(*DOCUMENT_KEY_COLUMNS)
    )
    return map_batches(
        annotated, _remove_duplicate_spans, _RESULT_SCHEMA, window=min_length
    )


def _pack_stretches(
    starts: np.ndarray, window_counts: np.ndarray, leads: np.ndarray | int = 0
) -> np.ndarray:
    return (starts * _FIELD_RADIX + window_counts) * _FIELD_RADIX + leads


def _unpack_stretches(
    stretches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        stretches // _FIELD_RADIX**2,
        stretches // _FIELD_RADIX % _FIELD_RADIX,
        stretches % _FIELD_RADIX,
    )


def _find_anchors(batches: Batches, window: int, anchor: int) -> Batches:
    for batch in batches:
        (data, offsets), block_results = flatten_bytes(batch["text"]), []
        for block_start in range(0, len(data) - window + 1, _WINDOWS_PER_BLOCK):
            block = data[block_start : block_start + _WINDOWS_PER_BLOCK + window - 1]
            keys, positions, runs = _anchors(block, window, anchor)
            rows = np.searchsorted(offsets, block_start + positions, "right") - 1
            starts = np.maximum(runs[:-1], offsets[rows] - block_start)
            window_counts = (
                np.minimum(runs[1:], offsets[rows + 1] - block_start - window + 1)
                - starts
            )
            stretches = np.array(
                [rows, keys, window_counts, positions - starts, starts]
            )[:, window_counts > 0]
            rows, keys, window_counts, leads, starts = _merge_periodic_spans(
                stretches, block, window
            )
            block_results.append(
                [
                    rows,
                    keys,
                    _pack_stretches(
                        block_start + starts - offsets[rows], window_counts, leads
                    ),
                ]
            )
        if block_results:
            rows, keys, stretches = np.hstack(block_results)
            doc_keys = batch.select(DOCUMENT_KEY_COLUMNS).take(rows)
            yield add_salt(
                doc_keys.add_column(0, "key", keys).append_column("stretch", stretches)
            )


def _anchors(
    block: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, positions and window offsets of a block's anchors, ignoring document boundaries."""
    word_hashes = mix64(sliding_byte_windows(block).copy())
    count = len(block) - anchor + 1
    hashes = word_hashes[:count].copy()
    for offset in range(8, anchor, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + count]

    # Pack the position into the low bits so that the sliding minimum breaks ties by leftmost position.
    minima = hashes >> 24 << 24 | np.arange(count, dtype=np.uint64)
    width = 1
    while step := min(width, window - anchor + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    runs = find_run_offsets(minima)
    positions = (minima[runs[:-1]] & (2**24 - 1)).view(np.int64)
    return hashes[positions].view(np.int64), positions, runs


def _merge_periodic_spans(
    stretches: np.ndarray, block: np.ndarray, window: int
) -> np.ndarray:
    """Merge stretches identical to their predecessor and mark them as known duplicates.

    Text with a short period would otherwise produce one stretch per period.
    """
    window_counts, starts = stretches[2], stretches[4]
    is_repeat = np.zeros(len(starts), bool)
    is_repeat[1:] = (stretches[:4, 1:] == stretches[:4, :-1]).all(axis=0)
    if not is_repeat.any():
        return stretches
    for period in np.unique(window_counts[is_repeat]):
        mask = is_repeat & (window_counts == period)
        mismatches = np.flatnonzero(block[period:] != block[:-period])
        is_repeat[mask] = np.equal(
            *np.searchsorted(
                mismatches, [starts[mask] - period, starts[mask] + window - 1]
            )
        )
    runs = find_run_offsets(
        np.where(is_repeat, -1 - starts // (_FIELD_RADIX - window), starts)
    )[:-1]
    merged = stretches[:, runs]
    merged[2], merged[3, is_repeat[runs]] = (
        np.add.reduceat(window_counts, runs),
        _REPEAT_SENTINEL,
    )
    return merged


def _extract_candidate_spans(batches: Batches, window: int) -> Batches:
    for batch in batches:
        (data, offsets), (stretches, stretch_offsets) = flatten_bytes(
            batch["text"]
        ), flatten_lists(batch["suspect"])
        is_unresolved = _unpack_stretches(stretches)[2] != _REPEAT_SENTINEL
        stretches = stretches[is_unresolved]
        parent_rows = offsets_to_parent_indices(stretch_offsets)[is_unresolved]
        for chunk_start in range(0, len(stretches), _STRETCHES_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + _STRETCHES_PER_BATCH)
            (starts, window_counts, leads), rows = (
                _unpack_stretches(stretches[chunk]),
                parent_rows[chunk],
            )
            lengths = window_counts + window - 1
            spans = to_binary_array(
                data[concat_ranges(offsets[rows] + starts, lengths)],
                lengths_to_offsets(lengths),
            )
            doc_keys = batch.select(DOCUMENT_KEY_COLUMNS).take(rows).columns
            yield pa.record_batch(
                [spans, leads, *doc_keys, starts], ["piece", "lead", *_POSITION_KEYS]
            )


def _find_first_occurrences(batches: Batches, window: int, anchor: int) -> Batches:
    """Yield the stretches of windows that occur for the first time. Rows in each bucket must be in corpus order."""
    for table in rebatch_by_key(batches, "bucket"):
        (data, offsets), leads = flatten_bytes(table["piece"]), table["lead"].to_numpy()
        anchor_starts = offsets[:-1] + leads
        window_counts = np.diff(offsets) - window + 1
        forward_sort = sort_suffixes(data, anchor_starts, window)
        backward_sort = sort_suffixes(
            data[::-1], len(data) - anchor_starts - anchor, window
        )

        window_offsets = lengths_to_offsets(window_counts)
        is_first = np.zeros(window_offsets[-1], bool)
        for anchor_offset in range(window - anchor + 1):
            active_rows = np.flatnonzero(
                (leads >= anchor_offset) & (leads - anchor_offset < window_counts)
            )
            group_ids = _prefix_group_ids(*forward_sort, window - anchor_offset) * len(
                table
            ) + _prefix_group_ids(*backward_sort, anchor + anchor_offset)
            first_rows = active_rows[
                np.unique(group_ids[active_rows], return_index=True)[1]
            ]
            is_first[window_offsets[first_rows] + leads[first_rows] - anchor_offset] = (
                True
            )

        starts, ends, span_offsets = find_true_spans(is_first, window_offsets)
        rows = offsets_to_parent_indices(span_offsets)
        stretches = _pack_stretches(
            table["start"].to_numpy()[rows] + starts - window_offsets[rows],
            ends - starts,
        )
        yield from table.select(DOCUMENT_KEY_COLUMNS).take(rows).append_column(
            "stretch", pa.array(stretches)
        ).to_batches()


def _prefix_group_ids(order: np.ndarray, lcp: np.ndarray, depth: int) -> np.ndarray:
    """Assign group ids such that two suffixes share an id if and only if their first ``depth`` bytes match."""
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(lcp < depth) - 1
    return group_ids


def _deduplicate_single_windows(spans: DataFrame, window: int) -> DataFrame:
    """Explode spans into single windows and keep the first occurrence of each.

    Each group holds only identical windows, so no suffix sorting is needed.
    """
    exploded = spans.select(
        "*", F.explode(F.sequence(F.lit(0), F.length("piece") - window)).alias("shift")
    )
    position = F.struct(
        *DOCUMENT_KEY_COLUMNS, (F.col("start") + F.col("shift")).alias("start")
    )
    digest = F.unhex(F.md5(F.substring("piece", F.col("shift") + 1, window)))
    first_seen = (
        exploded.groupBy(digest).agg(F.min(position).alias("first")).select("first.*")
    )
    return first_seen.select(*DOCUMENT_KEY_COLUMNS, _pack_stretches(F.col("start"), 1))


def _remove_duplicate_spans(batches: Batches, window: int) -> Batches:
    for chunk in iter_chunks(batches, max_bytes=2**22):
        data, offsets = flatten_bytes(chunk["text"])
        bounds = []
        for column in ("suspect", "fresh"):
            stretches, stretch_offsets = flatten_lists(chunk[column])
            starts, window_counts, _ = _unpack_stretches(stretches)
            starts += offsets[offsets_to_parent_indices(stretch_offsets)]
            bounds += [starts, starts + window_counts]
        # First occurrences lie within candidate stretches, so bounds with an odd count delimit the duplicates.
        endpoints, counts = np.unique(np.concatenate(bounds), return_counts=True)
        starts, ends = endpoints[counts % 2 == 1].reshape(-1, 2).T + [[0], [window - 1]]

        rows = np.searchsorted(offsets, starts, "right") - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        rows = rows[is_boundary[:-1]]
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))

        split_points = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
        )
        kept_bytes = to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        )
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "kept": kept_bytes,
                "removed": to_list_array(spans, span_offsets),
            }
        )
