"""NumPy utilities for ragged arrays: many short sequences stored as one flat array plus offsets.

Sequence ``i`` is the slice from ``offsets[i]`` to ``offsets[i + 1]``.
"""

import numpy as np
import xxhash

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 96


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.view(np.uint64) + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(
    offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def find_true_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of true values within each sequence, and per-sequence offsets into them."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[offsets] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    return (
        starts,
        np.flatnonzero(mask > continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def sliding_byte_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte window at each position of a byte array as an integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the elements in each span."""
    starts, lengths, data = (
        starts * data.itemsize,
        (ends - starts) * data.itemsize,
        data.view(np.uint8),
    )
    windows = sliding_byte_windows(data)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ^ lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN_THRESHOLD))
    bytes_hashed = 8
    while len(pending):
        remaining = lengths[pending] - bytes_hashed
        next_blocks = (
            windows[starts[pending] + bytes_hashed]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_blocks)
        pending = pending[remaining > 8]
        bytes_hashed = bytes_hashed + 8
    for span in np.flatnonzero(lengths > _LONG_SPAN_THRESHOLD):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word n-gram within each sequence, returning the hashes and their per-sequence offsets."""
    num_windows = max(len(word_hashes) - n + 1, 0)
    ngrams = word_hashes[:num_windows].copy()
    for shift in range(1, n):
        ngrams *= GOLDEN_RATIO_64
        ngrams += word_hashes[shift : shift + num_windows]
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return mix64(ngrams[concat_ranges(offsets[:-1], counts)]), lengths_to_offsets(
        counts
    )
