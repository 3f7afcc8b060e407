"""Word shingle sets: similarity thresholds, hashes, digests and parity sketches."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rainfare.llm.arrays import (
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    hash_spans,
    find_true_spans,
)
from rainfare.llm.batches import flatten_bytes


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard index of their distinct ``words``-word shingles is at least ``threshold``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``words`` words forms a
    single shingle. Set sizes may be passed as scalars, arrays or columns.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be at least 1, and threshold must lie above 0 and not above 1"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def holds(self, intersection_size, total_size):
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        num, denom = self.ratio
        return intersection_size * denom >= (total_size - intersection_size) * num

    def max_difference(self, size):
        """Return the maximum size of the symmetric difference between a set of this size and a similar set."""
        num, denom = self.ratio
        return (
            F.floor(size * (denom - num) / num)
            if isinstance(size, Column)
            else size * (denom - num) // num
        )

    def smallest_partner(self, size):
        """Return the minimum size of a set that can be similar to a set of this size."""
        num, denom = self.ratio
        return -(-size * num // denom)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a flat array and its offsets."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, ends, offsets = find_true_spans(
        (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t")), offsets
    )
    word_hashes = hash_spans(data, starts, ends)
    word_counts = np.diff(offsets)
    pad_lengths = np.where(
        word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0
    )
    padded = np.insert(word_hashes, np.repeat(offsets[1:], pad_lengths), 0)
    shingles, offsets = hash_ngrams(
        padded, lengths_to_offsets(word_counts + pad_lengths), shingle_size
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    np.not_equal(shingles[1:], shingles[:-1], out=is_first[1:-1])
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_parity_sketches(
    bitmasks: np.ndarray, shingles: np.ndarray, offsets: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return one sketch per set, concatenated. Each shingle's bitmask is XORed into the cell selected by its hash."""
    sizes = np.diff(offsets)
    sketch_offsets = lengths_to_offsets(widths)
    cells = np.repeat(sketch_offsets[:-1], sizes) + (
        (shingles >> 33).view(np.int64) * np.repeat(widths, sizes) >> 31
    )
    sketches = np.zeros(sketch_offsets[-1], np.uint64)
    np.bitwise_xor.at(sketches, cells, bitmasks)
    return sketches


def hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit digest of each shingle set."""
    return mix64(
        np.diff(np.cumulative_sum(shingles, include_initial=True)[offsets])
    ).view(np.int64)
