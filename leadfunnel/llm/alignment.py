"""Smith-Waterman alignment of word sequences, and bounds on n-gram overlap derived from alignment scores."""

from __future__ import annotations

import numpy as np

MATCH_SCORE = 2
MISMATCH_PENALTY = 1
GAP_PENALTY = 2


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end offsets in the passage.

    Ties go to the alignment that ends earliest in the item and is shortest in the passage.
    """
    # Pack each cell as score * `scale` + start offset, so that a single maximum propagates both.
    scale = len(passage) + 1
    columns = np.arange(scale)
    gap_cost = GAP_PENALTY * scale
    cumulative_gap_costs = gap_cost * columns
    row = columns
    best = (0, 0, 0)
    for word in item:
        cells = np.maximum(columns, row - gap_cost)
        substitution_scores = np.where(
            passage == word, MATCH_SCORE * scale, -MISMATCH_PENALTY * scale
        )
        cells[1:] = np.maximum(cells[1:], row[:-1] + substitution_scores)
        row = np.maximum.accumulate(cells + cumulative_gap_costs) - cumulative_gap_costs
        end = int(np.argmax(row // scale))
        score, start = divmod(int(row[end]), scale)
        if score > best[0]:
            best = score, start, end
    return best


def min_intact_ngrams(n_words: int, score: int, n: int) -> int:
    """Return a lower bound on the number of an item's n-grams preserved by any alignment with this score.

    Each substitution or insertion splits a run of matches, and each run has `n` - 1 fewer n-grams than words.
    """
    substitutions = np.arange(n_words + 1)
    matches = n_words - substitutions
    insertions = (
        MATCH_SCORE * matches - MISMATCH_PENALTY * substitutions - score
    ) // GAP_PENALTY
    return int(
        (matches - (n - 1) * (substitutions + insertions + 1))[insertions >= 0].min()
    )


def min_intact_pair_weight(score: int) -> int:
    """Return a lower bound on the total weight of the word pairs preserved by any alignment with this score.

    The bound is independent of item length. Adjacent words have weight `MATCH_SCORE`, and words separated by one
    other word have weight `MATCH_SCORE - MISMATCH_PENALTY`, which is the second word's net contribution to the
    score. A match after any other edit adds no more than that edit's penalty.
    """
    return score - MATCH_SCORE


def max_alignment_span(n_words: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Return the maximum number of passage words that an alignment with this score can span."""
    return n_words + (MATCH_SCORE * n_words - score) // GAP_PENALTY
