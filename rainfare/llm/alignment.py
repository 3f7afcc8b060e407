"""Smith-Waterman local alignment of two sequences of word hashes."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end positions in ``passage``."""
    score, item_end, passage_end = _find_best_alignment_end(item, passage)
    _, _, length = _find_best_alignment_end(
        item[:item_end][::-1], passage[:passage_end][::-1]
    )
    return score, passage_end - length, passage_end


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the score and end positions of the first optimal alignment, storing only one row of the score matrix."""
    row = np.zeros(len(passage) + 1, np.int64)
    gap_costs = -GAP * np.arange(len(passage) + 1)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # Adding back the cumulative gap cost reduces the horizontal gap recurrence to a running maximum.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        if row[passage_end := int(row.argmax())] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best
