"""A word n-gram index of benchmark items, used to find candidate passages for alignment."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np

from rainfare.llm.alignment import GAP, MATCH, MISMATCH
from rainfare.llm.arrays import (
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    find_true_spans,
)

# The hash membership filter is capped at 32 MB. As it fills up, more false positives reach the alignment step.
_SLOTS_PER_WORD, _MAX_SLOT_BITS = 64, 25

# An alignment with a positive score is shorter than this multiple of the item's length in words.
_REACH = 3

# Approximate number of seed hits, or surrounding words, processed per batch.
_BATCH_SIZE = 2**16


class SeedIndex:
    """An inverted index from seed n-grams to items, given as word hashes and offsets and numbered in input order."""

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        seed_words: int,
        required_score: Callable[[int], float],
    ) -> None:
        self._words = words
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        self.required = np.array(
            [required_score(length) for length in self._lengths.tolist()]
        )
        self._salts = mix64(np.add.reduceat(words, offsets[:-1]))

        seed_sizes = np.minimum(self._lengths, seed_words)
        self._seed_sizes = np.unique(seed_sizes).tolist()
        seeds, items = _seeds(words, offsets, seed_sizes)
        order = np.lexsort((items, seeds))
        distinct_indices = order[
            np.union1d(find_run_offsets(seeds[order]), find_run_offsets(items[order]))[
                :-1
            ]
        ]
        self._seeds = seeds[distinct_indices]
        self._items = items[distinct_indices]

        self._marks = np.zeros(
            2 ** min((len(words) * _SLOTS_PER_WORD).bit_length(), _MAX_SLOT_BITS), bool
        )
        self._marks[self._slots(seeds)] = True
        self._marks[
            self._slots(words ^ self._salts[offsets_to_parent_indices(offsets)])
        ] = True

    def words_of(self, item: int) -> np.ndarray:
        """Return the word hashes of an item."""
        return self._words[self._offsets[item] : self._offsets[item + 1]]

    def passages(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(item, start, end)`` for each text span near a seed hit that could reach the required score."""
        for seed_size in self._seed_sizes:
            for items, starts, ends in self._windows(words, offsets, seed_size):
                for lo, hi in pairwise(
                    find_run_offsets(np.cumsum(ends - starts) // _BATCH_SIZE)
                ):
                    yield from self._promising(
                        words, items[lo:hi], starts[lo:hi], ends[lo:hi]
                    )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._marks) - 1

    def _hits(self, ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of seed hits as sorted (item, n-gram index) pairs. No item is split across batches."""
        candidates = np.flatnonzero(self._marks[self._slots(ngrams)])
        candidates = candidates[np.argsort(ngrams[candidates])]
        runs = find_run_offsets(ngrams[candidates])
        lo, hi = (
            np.searchsorted(self._seeds, ngrams[candidates[runs[:-1]]], side)
            for side in ("left", "right")
        )
        items = self._items[concat_ranges(lo, hi - lo)]
        starts = np.repeat(runs[:-1], hi - lo)
        counts = np.repeat(np.diff(runs), hi - lo)
        batch_ids = np.cumsum(np.bincount(items, counts))[items] // _BATCH_SIZE
        for batch_id in np.unique(batch_ids):
            mask = batch_ids == batch_id
            pairs = (
                np.repeat(items[mask], counts[mask]) * len(ngrams)
                + candidates[concat_ranges(starts[mask], counts[mask])]
            )
            yield np.divmod(np.sort(pairs), len(ngrams))

    def _windows(
        self, words: np.ndarray, offsets: np.ndarray, seed_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield search windows around seed hits, merging overlapping windows for the same item and text."""
        ngrams, ngram_offsets = hash_ngrams(words, offsets, seed_size)
        for items, hits in self._hits(ngrams):
            rows = np.searchsorted(ngram_offsets, hits, "right") - 1
            centers = hits - ngram_offsets[rows] + offsets[rows]
            radius = _REACH * self._lengths[items]
            starts = np.maximum(centers - radius, offsets[rows])
            ends = np.minimum(centers + radius, offsets[rows + 1])
            is_new_window = np.append(
                True, (items[1:] != items[:-1]) | (starts[1:] >= ends[:-1])
            )
            yield items[is_new_window], starts[is_new_window], ends[
                np.roll(is_new_window, -1)
            ]

    def _promising(
        self,
        words: np.ndarray,
        items: np.ndarray,
        window_starts: np.ndarray,
        window_ends: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Prune windows using an upper bound on the score: any word found anywhere in the item counts as a match."""
        offsets = lengths_to_offsets(window_ends - window_starts)
        positions = concat_ranges(window_starts, window_ends - window_starts)
        window_ids = offsets_to_parent_indices(offsets)
        is_in_item = self._marks[
            self._slots(words[positions] ^ self._salts[items][window_ids])
        ]
        scores = np.where(is_in_item, MATCH, max(MISMATCH, GAP))
        # Shift each window below all previous ones so that scores do not carry over between windows.
        running_totals = np.cumsum(scores) - window_ids * (MATCH * len(scores))
        upper_bounds = running_totals - np.minimum.accumulate(running_totals - scores)

        starts = find_true_spans(upper_bounds > 0, offsets)[0]
        qualifying = np.flatnonzero(upper_bounds >= self.required[items][window_ids])
        starts = starts[np.searchsorted(starts, qualifying, "right") - 1]
        last_in_run = find_run_offsets(starts)[1:] - 1
        starts = starts[last_in_run]
        ends = qualifying[last_in_run]
        return zip(
            items[window_ids[starts]].tolist(),
            positions[starts].tolist(),
            (positions[ends] + 1).tolist(),
            strict=True,
        )


def _seeds(
    words: np.ndarray, offsets: np.ndarray, seed_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes and their item indices, taking each item's n from ``seed_sizes``."""
    seeds, items = [], []
    for seed_size in np.unique(seed_sizes).tolist():
        ngrams, ngram_offsets = hash_ngrams(words, offsets, seed_size)
        item_indices = offsets_to_parent_indices(ngram_offsets)
        seeds.append(ngrams[seed_sizes[item_indices] == seed_size])
        items.append(item_indices[seed_sizes[item_indices] == seed_size])
    return np.concatenate(seeds), np.concatenate(items)
