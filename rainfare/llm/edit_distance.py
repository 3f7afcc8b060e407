"""Bounded edit distance between strings, as Spark column expressions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band uses one bit per diagonal, and the sum of two band vectors must not overflow a long.
MAX_EDITS = 30

_CHARACTER_BYTES = 4


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between ``left`` and ``right`` is at most ``max_edits``.

    Implements Hyyrö's banded variant of Myers' bit-parallel algorithm. Each bit vector is a long that holds the
    vertical deltas of the ``2 * max_edits + 1`` relevant diagonals and shifts down one row per character of ``right``.
    The distance is tracked along the diagonal that ends in the last cell. It never decreases along that diagonal, so
    updates are skipped once it exceeds ``max_edits``.
    """
    band_width = 2 * max_edits + 1
    length_diff = F.length(left) - F.length(right)
    band_mask = _long_literal(2**band_width - 1)
    padding_mask = _long_literal(2**max_edits - 1)

    def advance_state(
        state: Column, match_mask: Column, last_diagonal: Column
    ) -> Column:
        vert_pos, vert_neg = state["up"], state["down"]
        diag_zero = _bitwise_or_all(
            (match_mask.bitwiseAND(vert_pos) + vert_pos).bitwiseXOR(vert_pos),
            match_mask,
            vert_neg,
        ).bitwiseAND(band_mask)

        def build_next_state(diag_zero: Column) -> Column:
            horiz_pos = _bitwise_or_all(
                vert_neg, F.bitwise_not(_bitwise_or_all(diag_zero, vert_pos))
            )
            horiz_neg = diag_zero.bitwiseAND(vert_pos)
            shifted_diag = F.shiftright(diag_zero, 1)
            edits = state["edits"] + (diag_zero.bitwiseAND(last_diagonal) == 0).cast(
                "int"
            )
            next_vert_pos = _bitwise_or_all(
                horiz_neg, F.bitwise_not(_bitwise_or_all(shifted_diag, horiz_pos))
            ).bitwiseAND(band_mask)
            return _make_state(next_vert_pos, shifted_diag.bitwiseAND(horiz_pos), edits)

        return _evaluate_once(diag_zero, build_next_state)

    def compute_distance(pair: Column) -> Column:
        def process_character(state: Column, position: Column) -> Column:
            def build_match_mask(target_char: Column) -> Column:
                comparisons = (
                    _char_at(pair["rows"], position + bit) == target_char
                    for bit in range(band_width)
                )
                return _bitwise_or_all(
                    *(
                        F.when(is_match, _long_literal(2**bit)).otherwise(
                            _long_literal(0)
                        )
                        for bit, is_match in enumerate(comparisons)
                    )
                )

            match_mask = _evaluate_once(
                _char_at(pair["columns"], position), build_match_mask
            )
            next_state = _evaluate_once(
                match_mask,
                lambda mask: advance_state(state, mask, pair["last_diagonal"]),
            )
            return F.when(state["edits"] > max_edits, state).otherwise(next_state)

        return F.aggregate(
            _positions(right),
            _make_state(band_mask - padding_mask, padding_mask, F.abs(length_diff)),
            process_character,
        )["edits"]

    # The band starts above the first row, so pad with bytes that cannot match any character.
    padded_left = F.concat(
        F.lit(b"\xff" * _CHARACTER_BYTES * max_edits), _encode_fixed_width(left)
    )
    last_diagonal = F.call_function(
        "shiftleft", _long_literal(1), length_diff + max_edits
    )
    pair = F.struct(
        padded_left.alias("rows"),
        _encode_fixed_width(right).alias("columns"),
        last_diagonal.alias("last_diagonal"),
    )
    return (F.abs(length_diff) <= max_edits) & (
        (right == "") | (_evaluate_once(pair, compute_distance) <= max_edits)
    )


def parity_sketch(text: Column) -> Column:
    """Build two 64-bit parity masks, toggling one bit per character and per bigram. See ``may_be_within_edits``."""

    def toggle_bit(bits: Column, position: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function("shiftleft", _long_literal(1), position.cast("int"))
        )

    def update_sketch(state: Column, char_hash: Column) -> Column:
        bigram_bits = toggle_bit(
            state["pairs"], F.shiftright(state["previous"], 6).bitwiseXOR(char_hash)
        )
        return F.struct(
            toggle_bit(state["singles"], char_hash).alias("singles"),
            bigram_bits.alias("pairs"),
            char_hash.alias("previous"),
        )

    initial_state = F.struct(
        _long_literal(0).alias("singles"),
        _long_literal(0).alias("pairs"),
        F.lit(0).alias("previous"),
    )
    char_hashes = _evaluate_once(
        _encode_fixed_width(text),
        lambda encoded: F.transform(
            _positions(text), lambda i: F.hash(_char_at(encoded, i))
        ),
    )
    return F.when(text == "", initial_state).otherwise(
        F.aggregate(char_hashes, initial_state, update_sketch)
    )


def may_be_within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether two parity sketches could belong to strings within ``max_edits`` of each other.

    This is a cheap prefilter with no false negatives: one edit toggles at most two character bits and four bigram bits.
    """
    unigram_distance, bigram_distance = (
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in ("singles", "pairs")
    )
    return (bigram_distance <= 4 * max_edits) & (unigram_distance <= 2 * max_edits)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _encode_fixed_width(text: Column) -> Column:
    """Encode as UTF-32, which gives constant-time character access and uses far less memory than an array for long texts."""
    return F.encode(text, "UTF-32")


def _char_at(encoded_text: Column, position: Column) -> Column:
    return F.substring(encoded_text, position * _CHARACTER_BYTES + 1, _CHARACTER_BYTES)


def _positions(text: Column) -> Column:
    return F.sequence(F.lit(0), F.length(text) - 1)


def _make_state(vert_pos: Column, vert_neg: Column, edits: Column) -> Column:
    return F.struct(vert_pos.alias("up"), vert_neg.alias("down"), edits.alias("edits"))


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
