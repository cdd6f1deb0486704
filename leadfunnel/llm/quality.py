"""Document quality scoring by the likelihood ratio of n-grams in trusted text versus the raw corpus.

The features follow importance resampling for language models (Xie et al., 2023): unigrams and bigrams of words and
punctuation runs, hashed into a fixed number of buckets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from leadfunnel.concurrency import run_concurrently
from leadfunnel.llm.batches import (
    apply_text_udf,
    offsets_to_segment_ids,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from leadfunnel.llm.copy_weights import FULL_WEIGHT, DuplicateWeights
from leadfunnel.llm.counting import NOISE_MARGIN, count_text_features
from leadfunnel.llm.words import (
    TextHashes,
    TokenizedTexts,
    hash_ngrams,
    mix64,
    split_words,
    hash_words,
    split_punctuation,
)
from leadfunnel.operators.joins import LookupTable

MIN_WORDS = 50
MAX_REPEATED_PCT = 50

# Small enough that buckets capture writing style rather than overfitting to one document and its duplicates.
_NUM_BUCKETS = 1 << 14
_SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-likelihood ratios of trusted text to the raw corpus.

    A document's score is the mean over its n-grams, so it is independent of length. Zero means equally likely under
    both distributions. `min_score` is slightly below zero, so that a clean corpus is kept in full.
    """

    log_ratios: np.ndarray
    min_score: float = -0.15

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, quality metrics and the filter decision per input row. Words are split on ASCII whitespace.

        - `n_words`, `word_chars`: number of words and their total length in code points;
        - `n_symbols`: number of characters in `#*$%&|<>`;
        - `n_dup_lines`: number of non-blank lines that duplicate an earlier line;
        - `n_repeat_words`: number of words in trigrams that occur more than once;
        - `base_failed`: fewer than 50 words, or more than half of them repeated;
        - `kept`: not `base_failed`, and a `score` of at least `min_score`.

        A null text is treated as empty and fails. Each result depends only on the text, so ids may be null or
        duplicated.
        """
        return docs.select("doc_id", self._verdict().alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `judge` marks as `kept`, with all their columns."""
        return docs.where(self._verdict()["kept"])

    def _verdict(self) -> Column:
        result_type = (
            "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, score double"
        )
        return apply_text_udf("text", result_type, lambda: self._judge_piece)

    def _judge_piece(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        n_words = np.diff(words.bounds)
        n_repeat_words = _count_repeated_words(words)
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEATED_PCT * n_words
        )

        features = _hash_ngram_features(words)
        log_ratio_sum = sum(
            segment_sums(self.log_ratios[buckets], bounds, np.float64)
            for buckets, bounds in features
        )
        score = log_ratio_sum / np.maximum(
            sum(np.diff(bounds) for _, bounds in features), 1
        )

        def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
            return segment_sums(vocab_values.to_numpy()[words.ids], words.bounds)

        return to_struct_array(
            n_words=n_words,
            word_chars=sum_per_text(pc.utf8_length(words.vocabulary)),
            n_symbols=sum_per_text(
                pc.count_substring_regex(words.vocabulary, _SYMBOLS)
            ),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (score >= self.min_score),
            score=score,
        )


def fit_quality_model(trusted: DataFrame, corpus: DataFrame) -> QualityModel:
    """Fit the model on the n-gram counts of both tables. Only the bucket totals are collected to the driver.

    The trusted multinomial is smoothed towards the raw one, and deviates only where the counts differ by more than
    sampling noise. This keeps a small trusted set from penalizing unseen n-grams. If either table has no words,
    every score is zero.

    In both tables, a group of duplicates is downweighted to count as a few documents. Otherwise a large group would
    shift the score of every other text, and would itself be penalized for being common.
    """
    target_counts, raw_counts = run_concurrently(
        corpus.sparkSession, *(partial(_count_buckets, df) for df in (trusted, corpus))
    )
    if not (target_counts.any() and raw_counts.any()):
        return QualityModel(np.zeros(_NUM_BUCKETS))
    expected = (raw_counts + 1) * target_counts.sum() / (raw_counts + 1).sum()
    sqrt_counts = np.sqrt(target_counts)
    smoothed = np.clip(
        expected,
        np.maximum(sqrt_counts - NOISE_MARGIN, 0) ** 2,
        (sqrt_counts + NOISE_MARGIN) ** 2,
    )
    return QualityModel(
        np.log(smoothed / smoothed.sum()) - np.log(expected / expected.sum())
    )


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with at least one row in `labels` that has `quality` 1 and is not flagged `toxic`."""
    trusted_ids = (
        labels.where("quality = 1 AND NOT toxic <=> 1").select("doc_id").distinct()
    )
    return LookupTable(trusted_ids, "doc_id").join(
        docs.select("doc_id", "text"), "left_semi"
    )


def _hash_ngram_features(words: TokenizedTexts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the bucket indices and per-text offsets, for unigrams and for bigrams."""
    tokens = hash_words(split_punctuation(words))
    return [
        ((ngrams.values % _NUM_BUCKETS).astype(np.intp), ngrams.bounds)
        for ngrams in (tokens, hash_ngrams(tokens, 2))
    ]


def _count_buckets(docs: DataFrame) -> np.ndarray:
    duplicate_weights = DuplicateWeights(docs)

    def extract_weighted_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        (buckets, bounds), weights = zip(
            *_hash_ngram_features(words)
        ), duplicate_weights.of(words)
        return np.concatenate(buckets), np.concatenate(
            [np.repeat(weights, np.diff(offsets)) for offsets in bounds]
        )

    return (
        count_text_features(docs, _NUM_BUCKETS, extract_weighted_buckets) / FULL_WEIGHT
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    # Include the text index in each word's key, so that trigrams from different texts never match.
    word_keys = (offsets_to_segment_ids(words.bounds) << 32 | words.ids).astype(
        np.uint64
    )
    trigrams = hash_ngrams(TextHashes(mix64(word_keys + 1), words.bounds), 3)
    is_repeated = pd.Series(trigrams.values).duplicated(keep=False).to_numpy()
    starts = concat_ranges(words.bounds[:-1], np.diff(trigrams.bounds))[is_repeated]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return segment_sums(is_covered, words.bounds)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    bounds = line_lists.offsets.to_numpy()
    line_ids = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    is_duplicate = (
        pd.Series(offsets_to_segment_ids(bounds) << 32 | line_ids)
        .duplicated()
        .to_numpy()
    )
    return segment_sums(is_duplicate & has_word[line_ids], bounds)
