"""Count the tokens of a unigram tokenizer without materialising them."""

from __future__ import annotations

import math
from collections.abc import Collection
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from leadfunnel.llm.batches import as_list, apply_text_udf, segment_sums
from leadfunnel.llm.word_cache import WordCache

_SPACE_MARK = "▁"
# Penalty that the tokenizers subtract from the lowest piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and `n_tokens`, the number of pieces in the best-scoring segmentation, for each input row.

    `model_path` is a SentencePiece model, whose pieces and scores are read as a unigram vocabulary. For a model
    trained as BPE, the counts therefore differ from the model's own. Null or empty text has no tokens.
    Rows are counted independently, without a shuffle, so ids may be null or duplicated.
    """
    model = Path(model_path).read_bytes()
    return docs.select(
        "doc_id",
        apply_text_udf("text", "long", lambda: UnigramTokenCounter(model).count).alias(
            "n_tokens"
        ),
    )


class UnigramTokenCounter:
    """Counts tokens with a Viterbi search that tracks a score and a count per position, without backpointers.

    Matches the unigram model of the `tokenizers` library: scores are summed in double precision, and ties are
    broken in favour of the longer last piece. An unknown character counts as one token per byte if the
    vocabulary has byte fallback pieces; otherwise consecutive unknown characters count as a single token.
    """

    def __init__(self, model: bytes):
        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        piece_ids = range(len(processor))
        scores = {
            processor.id_to_piece(i).replace(_SPACE_MARK, " "): processor.get_score(i)
            for i in piece_ids
            if not (
                processor.is_control(i)
                or processor.is_unknown(i)
                or processor.is_byte(i)
                or processor.is_unused(i)
            )
        }
        self._has_bytes = any(map(processor.is_byte, piece_ids))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score, 1, False))
        self._cache = WordCache(_build_split_table(scores, self._has_bytes))

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        normalized = [
            self._model.normalize(text).replace(_SPACE_MARK, " ")
            for text in as_list(texts)
        ]
        counts = self._cache.apply(
            self._count_words, pa.array(normalized, pa.large_string())
        )
        return pa.array(
            segment_sums(counts.values.to_numpy(), counts.offsets.to_numpy())
        )

    def _count_words(self, words: list[str]) -> pa.ListArray:
        for character in set("".join(words)):
            if character not in self._matcher:
                n_tokens = len(character.encode()) if self._has_bytes else 1
                self._matcher.add_word(
                    character, (1, self._unknown_score, n_tokens, not self._has_bytes)
                )
        self._matcher.make_automaton()
        counts = np.fromiter(map(self._count_word, words), np.int32, len(words))
        return pa.ListArray.from_arrays(
            np.arange(len(words) + 1, dtype=np.int32), counts
        )

    def _count_word(self, word: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(best_scores)
        ends_with_unknown = [False] * len(best_scores)
        # Matches are ordered by end position, then longest first, so a strict comparison applies the tie-break rule.
        for last_index, (length, score, n_tokens, is_unknown) in self._matcher.iter(
            word
        ):
            end = last_index + 1
            start = end - length
            if best_scores[start] + score > best_scores[end]:
                best_scores[end] = best_scores[start] + score
                counts[end] = counts[start] + (
                    0 if is_unknown and ends_with_unknown[start] else n_tokens
                )
                ends_with_unknown[end] = is_unknown
        return counts[-1]


def _build_split_table(pieces: Collection[str], has_byte_fallback: bool) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split, as no piece or run of unknown characters spans them."""
    can_split = np.tile(
        [has_byte_fallback or chr(byte) in pieces for byte in range(256)], (256, 1)
    )
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split
