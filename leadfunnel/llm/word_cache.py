"""Per-task word cache that tokenizes each distinct word once, since most words in a text are repeats."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadfunnel.llm.batches import as_list, get_bytes_and_offsets

_CACHE_BYTES = 32 * 1024 * 1024


def build_gpt2_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs between which the GPT-2 split pattern always starts a new match.

    This holds for whitespace after non-whitespace, and for punctuation after a letter or digit.
    """
    split_table = np.zeros((256, 256), bool)
    split_table[:, list(b" \t\r\n")] = True
    split_table[[c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]] = (
        False
    )
    split_table[
        np.ix_(
            list((string.ascii_letters + string.digits).encode()),
            list(string.punctuation.encode()),
        )
    ] = True
    return split_table


class WordCache:
    """Split texts losslessly into words and memoize the list of integers that a single function returns for each.

    `split_table[a, b]` is true if no token spans adjacent bytes `a` and `b`, so per-word tokenization is exact.
    The cache is cleared when full, which affects performance but not results.
    """

    def __init__(self, split_table: np.ndarray):
        self.may_cut = split_table
        self._clear()

    def apply(
        self, compute_fn: Callable[[list[str]], pa.ListArray], texts: pa.Array
    ) -> pa.ListArray:
        """Return the concatenated per-word results for each text, calling `compute_fn` only on cache misses."""
        if self._words.nbytes + self._results.nbytes > _CACHE_BYTES:
            self._clear()
        words, text_offsets = self._cut(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._places_of(encoded.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_words = encoded.dictionary.take(misses)
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._results = pa.concat_arrays(
                [self._results, compute_fn(as_list(new_words))]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        word_results = self._results.take(cache_indices[encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            word_results.offsets.take(text_offsets), word_results.values
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words and each text's offsets into them. Only bytes below "A" are worth splitting before."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(data < ord("A"))
        is_boundary[candidates] = self.may_cut[data[candidates - 1], data[candidates]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words, np.searchsorted(boundaries, offsets)

    def _places_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, or -1 for a cache miss."""
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        return cache_indices

    def _clear(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._results = pa.array([], pa.list_(pa.int32()))
