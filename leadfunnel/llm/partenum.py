"""PartEnum signatures for the Jaccard similarity of shingle sets (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes and differ in a bounded number of shingles. For each size band, the shingle hash range
is split into partitions, and each partition into three parts. A set gets one signature for each pair of parts in a
partition: a hash of its shingles in those parts. One differing shingle changes two of a partition's three signatures,
and a second is needed to change the third, so similar sets are guaranteed to share some signatures.
"""

from __future__ import annotations

import math
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadfunnel.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from leadfunnel.llm.words import TextHashes, hash_ngrams, mix64, split_words, hash_words

_NUM_PARTS = 3
_PART_SUBSETS = list(combinations(range(_NUM_PARTS), _NUM_PARTS - 1))
# Using more partitions than needed to guarantee one shared signature makes similar sets share many. Each set can then
# drop its most common signatures, which come from boilerplate or from empty parts.
_SURPLUS = 1.25
# Wider bands need more partitions, while narrower bands make more sets generate signatures for two bands.
_BAND_GROWTH = 1.5


class PartEnum:
    """Signature scheme for sets of `shingle_words`-word shingles with a Jaccard threshold of `min_percent`."""

    def __init__(self, shingle_words: int, min_percent: int):
        if shingle_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )
        self.shingle_words = shingle_words
        self.min_percent = min_percent
        upper_bounds = [4]
        while upper_bounds[-1] < 1 << 40:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_GROWTH, 100 / min_percent))
            )
        self._band_tops = np.array(upper_bounds)
        max_diff = self._max_difference(self._band_tops, self._band_tops)
        self._partitions = np.ceil(_SURPLUS * (max_diff + 1) / 2).astype(np.int64)

    def shingle_sets(self, texts: pa.Array) -> TextHashes:
        """Return each text's distinct shingles as sorted hashes. A text with too few words is a single shingle."""
        words = hash_words(split_words(pc.ascii_lower(texts)))
        shingles = hash_ngrams(words, self.shingle_words, whole_if_shorter=True)
        values = mix64(shingles.values)
        bounds = shingles.bounds
        for start, stop in pairwise(bounds.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[bounds] = True
        return TextHashes(
            values[is_first[:-1]],
            lengths_to_offsets(segment_sums(is_first[:-1], bounds)),
        )

    def are_similar(
        self, intersection_sizes: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard threshold, given their sizes and intersection size."""
        return 100 * intersection_sizes >= self.min_percent * (
            sizes + other_sizes - intersection_sizes
        )

    def shared_at_least(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures each set shares with a similar set, in its even and odd bands."""
        set_indices, bands = self._bands(sizes)
        max_match_size = np.minimum(
            self._band_tops[bands], sizes[set_indices] * 100 // self.min_percent
        )
        max_diff = self._max_difference(sizes[set_indices], max_match_size)
        partitions = self._partitions[bands]
        min_shared = np.zeros((len(sizes), 2), np.int64)
        min_shared[set_indices, bands % 2] = (
            len(_PART_SUBSETS) * partitions
            - max_diff
            - np.minimum(max_diff, partitions)
        )
        return min_shared

    def signatures(self, shingles: TextHashes) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures and the set index of each. A signature's lowest bit is the parity of its band."""
        sizes = np.diff(shingles.bounds)
        set_indices, bands = self._bands(sizes)
        partitions = self._partitions[bands]
        partition_offsets = lengths_to_offsets(partitions)

        values = shingles.values[
            concat_ranges(shingles.bounds[set_indices], sizes[set_indices])
        ]
        part_indices = (values >> 33).astype(np.int64) * np.repeat(
            _NUM_PARTS * partitions, sizes[set_indices]
        ) >> 31
        part_hashes = np.zeros(_NUM_PARTS * partition_offsets[-1], np.uint64)
        np.add.at(
            part_hashes,
            np.repeat(_NUM_PARTS * partition_offsets[:-1], sizes[set_indices])
            + part_indices,
            mix64(values),
        )

        partition_keys = (
            np.repeat(bands, partitions) << 40 | concat_ranges(0, partitions) << 2
        ).astype(np.uint64)
        projections = np.column_stack(
            [
                mix64(mix64(partition_keys + subset_id))
                + sum(part_hashes[part::_NUM_PARTS] for part in subset)
                for subset_id, subset in enumerate(_PART_SUBSETS, 1)
            ]
        )
        signatures = (
            mix64(projections).view(np.int64) & ~1
            | np.repeat(bands % 2, partitions)[:, None]
        )
        return signatures.ravel(), np.repeat(
            set_indices[offsets_to_segment_ids(partition_offsets)], len(_PART_SUBSETS)
        )

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of set indices and their bands.

        Two sets are matched in the band of the larger one, so some sets are also assigned to the next band.
        """
        own_band = np.searchsorted(self._band_tops, sizes)
        max_band = np.searchsorted(self._band_tops, sizes * 100 // self.min_percent)
        non_empty = np.flatnonzero(sizes)
        in_next_band = np.flatnonzero(max_band > own_band)
        return np.concatenate([non_empty, in_next_band]), np.concatenate(
            [own_band[non_empty], max_band[in_next_band]]
        )

    def _max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return (
            (sizes + other_sizes) * (100 - self.min_percent) // (100 + self.min_percent)
        )
