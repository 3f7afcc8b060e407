"""Deduplicate exact and near-duplicate lines with a partition-based edit-distance join, using only the DataFrame API.

By the pigeonhole principle, if two lines are within k edits and one is split into k + 1 segments, the other contains
at least one of those segments unchanged at a nearby position. Segments are therefore indexed by line length and
segment number. Each line probes the index with the few substrings that could match a segment of a line of equal or
shorter length, and only lines that share a key are compared.

Exact duplicates are collapsed first with a partial aggregation. Only the numbers of the retained lines are joined back
to the documents, so a heavily duplicated line never becomes a skewed join key. Candidate pairs are verified in a semi
join condition and are never materialized as rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.llm.edit_distance import (
    MAX_EDITS,
    may_be_within_edits,
    parity_sketch,
    within_edits,
)
from rainfare.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    join_on_document_key,
    document_key,
    left_tiles,
    right_tiles,
    store,
    flatten_doc_struct,
)
from rainfare.operators.columns import with_columns_evaluated_once
from rainfare.operators.keyed import join_skewed
from rainfare.sinks.workspace import drop_materialized


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 30,
    lines_per_tile: int = 1024,
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding ``n_lines`` (non-blank input lines) and ``n_removed`` to each row.

    A line is removed if an earlier line (smaller ``doc_id``, or earlier in the same document) is identical, or if both
    have at least ``min_length`` characters and are within ``max_edits`` edits. Lines are split on line feeds and
    compared against the original input, with no upper limit on their length.

    Blank lines and null or empty texts are preserved. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text are treated as one document and get the same result. Empty input
    produces empty output. Other columns pass through, but existing ``n_lines`` and ``n_removed`` are overwritten.
    ``lines_per_tile`` limits how many lines sharing a segment are compared in one tile; it does not affect the result.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_length <= max_edits:
        raise ValueError(
            f"max_edits must lie between 0 and {MAX_EDITS}, and below min_length"
        )
    # Compute the key in a separate select from posexplode, or the full text would be rehashed for every line.
    keyed_docs = docs.select(*document_key(), "text")
    numbered_lines = keyed_docs.select(
        *DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    # Hashes only speed up the sort and generate candidates. A hash match alone never removes a line.
    grouped_lines = numbered_lines.filter(~_is_blank(F.col("line"))).groupBy(
        F.xxhash64("line").alias("hash"), "line"
    )
    distinct_lines = grouped_lines.agg(
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "number")).alias("place")
    )
    lines = _with_shared_segments(
        distinct_lines.withColumn("scope", F.lit(0)), max_edits, min_length
    )

    near_duplicates = _find_near_duplicate_positions(lines, max_edits, lines_per_tile)
    flagged_positions = lines.selectExpr("place.*", "true AS first").union(
        near_duplicates.selectExpr("place.*", "false")
    )
    line_number_sets = [
        F.collect_set(F.when(F.col("first") == flag, F.col("number")))
        for flag in (True, False)
    ]
    retained_lines = store(
        flagged_positions.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.array_except(*line_number_sets).alias("staying")
        )
    )
    drop_materialized(lines)
    return _rebuild_documents(join_on_document_key(docs, retained_lines))


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r")) == ""


def _build_segment_key(
    max_edits: int,
    segment_number: Column,
    length_diff: Column | int = 0,
    shift: Column | int = 0,
) -> Column:
    """Build the index key for a segment of a line ``length_diff`` characters shorter, offset by ``shift``."""
    length = F.col("length") - length_diff
    start, end = (
        (length.cast("long") * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment_number, segment_number + 1)
    )
    position, size = start + shift + 1, end - start
    # Fast path for ASCII lines: slicing by byte offset avoids scanning characters and gives the same hash.
    byte_slice = F.substring("bytes", position, size)
    char_slice = F.substring("line", position, size).cast("binary")
    segment = F.when(F.col("length") == F.length("bytes"), byte_slice).otherwise(
        char_slice
    )
    return F.xxhash64("scope", length, segment_number, segment)


def _with_length_and_bytes(lines: DataFrame, **extra_columns: Column) -> DataFrame:
    return with_columns_evaluated_once(
        lines,
        {
            "length": F.length("line"),
            "bytes": F.col("line").cast("binary"),
            **extra_columns,
        },
    )


def _build_probe_keys(max_edits: int) -> Column:
    """Generate a row for each combination of segment number, length difference and shift to probe.

    At least one unchanged segment has no more edits than segments on each side of it, which bounds its shift.
    """
    probes = [
        F.struct(
            F.lit(segment_number).alias("number"),
            F.lit(length_diff).alias("shorter_by"),
            F.lit(shift).alias("shift"),
        )
        for length_diff in range(max_edits + 1)
        for segment_number in range(max_edits + 1)
        for shift in range(-segment_number, segment_number + 1)
        if abs(length_diff - shift) <= max_edits - segment_number
    ]
    return F.inline(F.array(probes))


def _with_shared_segments(
    distinct_lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Materialize each distinct line with the ``keys`` it shares with other lines, nulling its text if it has none."""
    lines = store(distinct_lines)
    key = _build_segment_key(
        max_edits, F.col("number"), F.col("shorter_by"), F.col("shift")
    )
    probes = (
        _with_length_and_bytes(lines)
        .filter(f"length >= {min_length}")
        .select("*", _build_probe_keys(max_edits))
        .withColumn("key", key)
    )
    segments = probes.filter("shorter_by = 0 AND shift = 0")
    index = segments.groupBy("key").agg(
        F.when(F.count("*") == 1, F.min("hash")).alias("sole_owner")
    )
    matches = join_skewed(probes, index.hint("shuffle_hash"), ["key"]).filter(
        "NOT hash <=> sole_owner"
    )
    matched_hashes = matches.select(
        "key", F.explode(F.array_compact(F.array("hash", "sole_owner"))).alias("hash")
    )
    shared_keys = store(
        matched_hashes.groupBy("hash").agg(F.collect_set("key").alias("keys"))
    )
    text = F.when(F.col("keys").isNotNull(), F.col("line")).alias("line")
    keyed_lines = store(
        lines.join(shared_keys.hint("merge"), "hash", "left").select(
            "place", "scope", "keys", text
        )
    )
    drop_materialized(lines, shared_keys)
    return keyed_lines


def _find_near_duplicate_positions(
    lines: DataFrame, max_edits: int, lines_per_tile: int, trim: bool = True
) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` of an earlier line. The result may contain duplicates.

    Templated lines create hot keys on their boilerplate text. Stripping their common prefix and suffix preserves edit
    distances, so the join is rerun on the remaining text, where the segments are more selective.
    """
    postings = lines.select("place", "scope", "line", F.explode("keys").alias("key"))
    hot_keys = store(_find_hot_keys(postings, lines_per_tile))
    trim = trim and not hot_keys.filter("head + tail > 0").isEmpty()
    is_trimmable = F.expr("coalesce(head + tail, 0) > 0") & F.lit(trim)

    sketched_lines = _with_length_and_bytes(
        lines.filter("keys IS NOT NULL"), sketch=parity_sketch(F.col("line"))
    )
    candidates = (
        sketched_lines.select("*", F.explode("keys").alias("key"))
        .drop("keys")
        .join(hot_keys, "key", "left")
    )
    near_duplicates = _compare_in_tiles(
        candidates.filter(~is_trimmable), max_edits, lines_per_tile
    )
    if not trim:
        return near_duplicates
    trimmed = (
        postings.join(hot_keys, "key")
        .filter(is_trimmable)
        .selectExpr(
            "place",
            "xxhash64(head, left(line, head), right(line, tail)) AS scope",
            "substring(line, head + 1, length(line) - head - tail) AS line",
        )
    )
    trimmed = trimmed.distinct().withColumn("hash", F.xxhash64("scope", "line"))
    return near_duplicates.union(
        _find_near_duplicate_positions(
            _with_shared_segments(trimmed, max_edits, 0),
            max_edits,
            lines_per_tile,
            False,
        )
    )


def _find_hot_keys(postings: DataFrame, lines_per_tile: int) -> DataFrame:
    """Return keys with more than ``lines_per_tile`` lines, with their ``size`` and common prefix and suffix lengths."""

    def common_prefix_length(text: Column) -> Column:
        min_max_chars = (F.split(agg_fn(text), "") for agg_fn in (F.min, F.max))
        return (
            F.array_position(
                F.zip_with(*min_max_chars, lambda left, right: left.eqNullSafe(right)),
                False,
            ).cast("int")
            - 1
        )

    hot_keys = (
        postings.groupBy("key")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > lines_per_tile)
    )
    prefix_length = common_prefix_length(F.col("line"))
    suffix_length = F.least(
        common_prefix_length(F.reverse("line")), F.min(F.length("line")) - prefix_length
    )
    return (
        join_skewed(postings, hot_keys, ["key"])
        .groupBy("key", "size")
        .agg(prefix_length.alias("head"), suffix_length.alias("tail"))
    )


def _compare_in_tiles(
    postings: DataFrame, max_edits: int, lines_per_tile: int
) -> DataFrame:
    num_blocks = F.coalesce(F.ceil(F.col("size") / lines_per_tile), F.lit(1))
    is_indexed = F.col("key").isin(
        [
            _build_segment_key(max_edits, F.lit(segment_number))
            for segment_number in range(max_edits + 1)
        ]
    )
    postings = postings.withColumns(
        {"left_blocks": num_blocks, "right_blocks": num_blocks, "indexed": is_indexed}
    )
    later, earlier = (
        postings.select(
            "key", "place", "line", "sketch", "indexed", tile_fn(F.xxhash64("place"))
        ).alias(name)
        for name, tile_fn in (("later", left_tiles), ("earlier", right_tiles))
    )
    same_tile = F.expr("later.key = earlier.key AND later.tile = earlier.tile")
    passes_prefilter = may_be_within_edits(
        F.col("later.sketch"), F.col("earlier.sketch"), max_edits
    )
    is_candidate = passes_prefilter & F.expr(
        "(later.indexed OR earlier.indexed) AND earlier.place < later.place"
    )
    is_near_duplicate = F.when(
        is_candidate,
        within_edits(F.col("later.line"), F.col("earlier.line"), max_edits),
    )
    return later.join(
        earlier.hint("merge"), same_tile & is_near_duplicate, "left_semi"
    ).select("place")


def _rebuild_documents(docs: DataFrame) -> DataFrame:
    retained_indices = F.coalesce("staying", F.array().cast("array<int>"))
    split_docs = with_columns_evaluated_once(
        docs, {"lines": F.split("doc.text", "\n"), "staying": retained_indices}
    )
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(_is_blank(line), i))
    )
    indexed_docs = with_columns_evaluated_once(split_docs, {"blanks": blank_indices})
    retained_lines = F.transform(
        F.sort_array(F.concat("staying", "blanks")), lambda i: F.get("lines", i)
    )
    n_lines = F.coalesce(F.array_size("lines") - F.array_size("blanks"), F.lit(0)).cast(
        "long"
    )
    return flatten_doc_struct(
        indexed_docs,
        text=F.array_join(retained_lines, "\n"),
        n_lines=n_lines,
        n_removed=n_lines - F.size("staying"),
    )
