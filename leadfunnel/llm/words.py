"""Word tokenization and n-gram hashing for batches of texts, using flat arrays."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from leadfunnel.llm.batches import (
    as_list,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

_PUNCTUATION = regex.compile(r"([^a-z\n\p{L}\p{M}\p{N}]+)")
# Thai, Japanese kana and Chinese characters.
_UNSPACED_LETTER = re.compile(r"([\u0e01-\u0e4e\u3041-\u30ff\u3400-\u9fff])")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text `i` are `vocabulary[ids[bounds[i] : bounds[i + 1]]]`."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


class TextHashes(NamedTuple):
    """Flattened 64-bit hashes. The hashes of text `i` are `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces empty words, which must be dropped.
    empty_idx = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        np.delete(ids, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
        encoded.dictionary,
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into alphanumeric words after NFKC normalization and case folding.

    In scripts written without spaces, each letter is treated as a word.
    """

    def normalize(lines: str) -> str:
        normalized = _PUNCTUATION.sub(
            " ", unicodedata.normalize("NFKC", lines).casefold()
        )
        return " ".join(_UNSPACED_LETTER.split(normalized))

    return _resplit_words(split_words(texts), normalize)


def split_punctuation(words: TokenizedTexts) -> TokenizedTexts:
    """Split each run of punctuation and symbols into a separate word."""
    return _resplit_words(words, lambda lines: " ".join(_PUNCTUATION.split(lines)))


def _resplit_words(
    words: TokenizedTexts, insert_spaces: Callable[[str], str]
) -> TokenizedTexts:
    """Split words further by applying `insert_spaces` once to the newline-delimited vocabulary."""
    subwords = split_words(
        pa.array(insert_spaces("\n".join(as_list(words.vocabulary))).split("\n"))
    )
    counts = np.diff(subwords.bounds)[words.ids]
    ids = subwords.ids[concat_ranges(subwords.bounds[words.ids], counts)]
    return TokenizedTexts(
        ids, lengths_to_offsets(segment_sums(counts, words.bounds)), subwords.vocabulary
    )


def hash_words(words: TokenizedTexts) -> TextHashes:
    """Hash the bytes of each word. Hashes are stable across batches."""
    vocabulary = as_list(words.vocabulary.cast(pa.large_binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return TextHashes(hashes[words.ids], words.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    mixed = (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> 29)


def hash_ngrams(
    word_hashes: TextHashes, n: int, whole_if_shorter: bool = False
) -> TextHashes:
    """Hash the word n-grams of each text, in order.

    A text with fewer than `n` words yields no hashes or, with `whole_if_shorter`, one hash of all its words.
    """
    starts = word_hashes.bounds[:-1]
    lengths = np.diff(word_hashes.bounds)
    ngrams = word_hashes.values.copy()
    for shift in range(1, min(n, len(ngrams))):
        short_text_starts = starts[(lengths > 0) & (lengths <= shift)]
        short_text_hashes = ngrams[short_text_starts]
        ngrams[:-shift] = mix64(ngrams[:-shift]) + word_hashes.values[shift:]
        ngrams[short_text_starts] = short_text_hashes
    counts = np.maximum(lengths - n + 1, (lengths > 0) & whole_if_shorter)
    return TextHashes(
        np.delete(ngrams, concat_ranges(starts + counts, lengths - counts)),
        lengths_to_offsets(counts),
    )
