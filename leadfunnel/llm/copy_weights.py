"""Downweight exact and near-duplicates so that a large cluster counts as a few documents in corpus statistics.

Each text is assigned to a few of a fixed number of sketch cells by its minimum shingle hashes (MinHash). Unrelated
texts are distributed evenly, while duplicates collide in the same cells. The texts in an overfull cell share the
total weight of a typical cell. This takes one scan, shuffles no text, and gives every text a positive weight.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from leadfunnel.llm.counting import NOISE_MARGIN, count_text_features
from leadfunnel.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    mix64,
    split_words,
    hash_words,
)

# Maximum weight. Weights are integers so that their sums don't depend on summation order.
FULL_WEIGHT = 1 << 16

_SHINGLE_WORDS = 5
_CELLS_PER_HASH = 1 << 16
# A near-duplicate is missed only if its edits produce the minimum shingle under every hash function.
_HASHES = 4


class DuplicateWeights:
    """Duplicate-aware weights for the texts of one DataFrame."""

    def __init__(self, docs: DataFrame):
        cell_counts = count_text_features(
            docs,
            _HASHES * _CELLS_PER_HASH,
            lambda texts: (_sketch_cells(split_words(texts)).ravel(), 1),
        )
        count_threshold = (np.sqrt(cell_counts.mean()) + NOISE_MARGIN) ** 2
        self._per_cell = np.ceil(
            FULL_WEIGHT * (count_threshold / np.maximum(cell_counts, count_threshold))
        ).astype(np.int64)

    def of(self, words: TokenizedTexts) -> np.ndarray:
        """Return each text's weight, from 1 to `FULL_WEIGHT`, taken from its cell with the highest count."""
        return self._per_cell[_sketch_cells(words)].min(axis=0)


def _sketch_cells(words: TokenizedTexts) -> np.ndarray:
    """Return the cell index for each hash function and text. Texts without words count as duplicates of each other."""
    hashes, offsets = hash_ngrams(
        hash_words(words), _SHINGLE_WORDS, whole_if_shorter=True
    )
    has_words = np.diff(offsets) > 0
    cells = np.zeros((_HASHES, len(has_words)), np.intp)
    for cell_row in cells:
        hashes = mix64(hashes)
        cell_row[has_words] = (
            np.minimum.reduceat(hashes, offsets[:-1][has_words]) % _CELLS_PER_HASH
        )
    return cells + _CELLS_PER_HASH * np.arange(_HASHES)[:, None]
