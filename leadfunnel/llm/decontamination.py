"""Detect benchmark items in training documents, including edited or reworded copies.

The search uses seed-and-extend. An item's seeds are those of its word pairs that are rarest in the corpus. Passages
with several seeds of one item are aligned with it word by word. Each item has enough seeds that every qualifying
alignment contains the required number, so the result equals that of aligning every document with every item. Part of
a long item can qualify with every other word replaced, so its seeds also include skip-grams with a one-word gap.

The benchmark is the query set, and is sent to the tasks in blocks of bounded size. The corpus is scanned once to
count the word pairs of all items, and then once per block to search. Neither step shuffles the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.alignment import (
    MATCH_SCORE,
    MISMATCH_PENALTY,
    align,
    min_intact_ngrams,
    min_intact_pair_weight,
    max_alignment_span,
)
from leadfunnel.llm.batches import (
    lengths_to_offsets,
    map_arrow_batches,
    offsets_to_segment_ids,
    iter_text_chunks,
    concat_ranges,
    slices_by_size,
    segment_sums,
)
from leadfunnel.llm.counting import count_text_features
from leadfunnel.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    anti_join_documents,
)
from leadfunnel.llm.words import TextHashes, split_normalized_words, hash_words
from leadfunnel.operators.ranking import running_total
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import create_intermediate_folder, work_folder

# Shorter runs of matching words can occur by chance.
MIN_MATCHED_WORDS = 8
# This many consecutive matching words count as a quote, regardless of item length.
QUOTED_WORDS = 20

_SEED_WORDS = 2
_SEEDS_PER_PASSAGE = 4
# Per pair type (adjacent, skip-gram): its weight in `min_intact_pair_weight`, and a distinct odd hash multiplier.
_PAIR_WEIGHTS = np.array([MATCH_SCORE, MATCH_SCORE - MISMATCH_PENALTY])
_PAIR_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_BLOCK_BYTES = 4 * 1024 * 1024
_HITS_AT_ONCE = 1_000_000
# Hash bucket collisions overestimate pair frequencies, which can slow the search but never loses a match.
_PAIR_COUNTERS = 1 << 20
_LEAKS = "doc_id long, text_hash long, item_id long, similarity double, first_word long, n_words long"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: int = 50,
    min_item_words: int = MIN_MATCHED_WORDS,
) -> DataFrame:
    """Return the best alignment of each document with each `benchmark` item (`item_id`, `text`) that it contains.

    Returns `doc_id`, `text_hash`, `item_id`, `similarity`, and the passage as `first_word` and `n_words`. Comparison
    ignores case and punctuation. A matching word scores 2, a substitution -1 and an insertion or deletion -2.
    `similarity` is the score divided by that of a verbatim copy, and must reach `min_percent`: at 50, a copy of half
    the item qualifies, as does one with every third word replaced. The score of twenty consecutive matching words
    qualifies regardless of similarity, so partial quotes of long items are also detected.

    The score must also reach that of eight consecutive matching words. Shorter items must match in full and have at
    least `min_item_words` words; lower that for a benchmark of short but distinctive items. Null texts never match.
    IDs may be null or duplicated on either side. Duplicate rows count once.
    """
    if not 40 <= min_percent <= 100:
        raise ValueError(
            "min_percent must be from 40 to 100; below that, a match may keep no seed intact"
        )
    if min_item_words < _SEED_WORDS:
        raise ValueError(
            f"min_item_words must be at least {_SEED_WORDS}, the length of a seed"
        )
    spark = docs.sparkSession
    output_dir = create_intermediate_folder(docs.sparkSession, "leaks")
    with work_folder(spark) as work:
        matches_dir = work.child("found")
        frequencies = _count_pair_frequencies(docs, benchmark)
        for block_id, items in enumerate(_iter_benchmark_blocks(benchmark, work)):
            index = _SeedIndex(
                _ItemPairIndex(items, min_percent), frequencies, min_item_words
            )
            matches_dir.write(
                f"block_{block_id}",
                map_arrow_batches(select_keyed_text(docs), index.search, _LEAKS),
            )
        leaks = spark.read.schema(_LEAKS).parquet(
            *map(matches_dir.path, matches_dir.names())
        )
        return output_dir.write("leaks", leaks.distinct())


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: int = 50,
    min_item_words: int = MIN_MATCHED_WORDS,
) -> DataFrame:
    """Summarize `find_leaks` per input row as `doc_id`, `contaminated`, `n_items` and the highest `similarity`."""
    leak_stats = (
        find_leaks(docs, benchmark, min_percent, min_item_words)
        .groupBy(F.struct(*DOCUMENT_KEY).alias("document"))
        .agg(F.count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    doc_keys = select_keyed_text(docs).select(
        "doc_id", F.struct(*DOCUMENT_KEY).alias("document")
    )
    return doc_keys.join(leak_stats, "document", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "nvl(similarity, 0) AS similarity",
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: int = 50,
    min_item_words: int = MIN_MATCHED_WORDS,
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a benchmark item, preserving all columns."""
    return anti_join_documents(
        docs, find_leaks(docs, benchmark, min_percent, min_item_words)
    )


def _hash_word_pairs(words: TextHashes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all adjacent and skip-gram pairs in text order, and a mask of the types each word starts."""
    hashes = np.zeros((len(words.values), len(_PAIR_WEIGHTS)), np.uint64)
    is_pair = np.ones(hashes.shape, bool)
    for pair_type in range(len(_PAIR_WEIGHTS)):
        distance = pair_type + 1
        hashes[:-distance, pair_type] = (
            words.values[:-distance] * _PAIR_FACTORS[pair_type]
            + words.values[distance:]
        )
        tail_positions = words.bounds[1:, None] - np.arange(1, distance + 1)
        is_pair[tail_positions[tail_positions >= 0], pair_type] = False
    return hashes[is_pair], is_pair


def _count_pair_frequencies(docs: DataFrame, benchmark: DataFrame) -> np.ndarray:
    """Count corpus occurrences of the benchmark's word pairs, bucketed by hash modulo `_PAIR_COUNTERS`."""

    def hash_to_buckets(texts: pa.Array) -> np.ndarray:
        return (
            _hash_word_pairs(hash_words(split_normalized_words(texts)))[0]
            % _PAIR_COUNTERS
        ).astype(np.intp)

    in_benchmark = (
        count_text_features(
            benchmark, _PAIR_COUNTERS, lambda texts: (hash_to_buckets(texts), 1)
        )
        > 0
    )

    def extract_benchmark_buckets(texts: pa.Array) -> tuple[np.ndarray, int]:
        buckets = hash_to_buckets(texts)
        return buckets[in_benchmark[buckets]], 1

    return count_text_features(docs, _PAIR_COUNTERS, extract_benchmark_buckets)


def _iter_benchmark_blocks(benchmark: DataFrame, work: Folder) -> Iterator[pa.Table]:
    """Yield the deduplicated items in blocks of at most `_BLOCK_BYTES` plus one item."""
    items = (
        benchmark.where(F.isnotnull("text"))
        .selectExpr("bigint(item_id) AS item_id", "text")
        .distinct()
        .selectExpr(
            "*", "xxhash64(item_id, text) AS place", "octet_length(text) + 16L AS bytes"
        )
    )
    with_totals = running_total(items, "place", "bytes", F.shiftright("place", 54))
    with_blocks = work.write(
        "items",
        with_totals.withColumn(
            "block", F.expr(f"(running_total - bytes) DIV {_BLOCK_BYTES}")
        ),
    )
    for (block_id,) in with_blocks.select("block").distinct().toLocalIterator():
        yield with_blocks.where(F.col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()


class _ItemPairIndex:
    """Index of the words and distinct word pairs in one block of benchmark items."""

    def __init__(self, items: pa.Table, min_percent: int):
        self.item_ids = items["item_id"].combine_chunks()
        self.words = hash_words(split_normalized_words(items["text"].combine_chunks()))
        self.n_words = np.diff(self.words.bounds)
        score_floors = MATCH_SCORE * np.minimum(self.n_words, MIN_MATCHED_WORDS)
        thresholds = np.maximum(
            -(-MATCH_SCORE * self.n_words * min_percent // 100), score_floors
        )
        self.min_scores = np.minimum(thresholds, MATCH_SCORE * QUOTED_WORDS)
        self.is_long = thresholds > MATCH_SCORE * QUOTED_WORDS
        pair_hashes, is_pair = _hash_word_pairs(self.words)
        self.numbers, distinct_hashes = pd.factorize(pair_hashes)
        start_positions, pair_types = np.nonzero(is_pair)
        self.bounds = np.searchsorted(start_positions, self.words.bounds)
        self.weights = _PAIR_WEIGHTS[pair_types]
        self.n_distinct = len(distinct_hashes)
        self._distinct = pd.Index(distinct_hashes)

    def frequencies(self, bucket_counts: np.ndarray) -> np.ndarray:
        """Look up the frequency of each distinct pair in the output of `_count_pair_frequencies`."""
        return bucket_counts[self._distinct.to_numpy() % _PAIR_COUNTERS]

    def locate(self, words: TextHashes) -> tuple[np.ndarray, np.ndarray]:
        """Return the pair ID and starting word position of each occurrence of an indexed pair in `words`."""
        pair_hashes, is_pair = _hash_word_pairs(words)
        pair_ids = self._distinct.get_indexer(pair_hashes)
        return pair_ids[pair_ids >= 0], np.flatnonzero(is_pair)[pair_ids >= 0] // len(
            _PAIR_WEIGHTS
        )


class _SeedIndex:
    """Selects the seeds for one block of benchmark items and searches documents for them."""

    def __init__(
        self, items: _ItemPairIndex, bucket_counts: np.ndarray, min_item_words: int
    ):
        self._items = items
        frequencies = items.frequencies(bucket_counts)
        self._reach = max_alignment_span(items.n_words, items.min_scores)
        self._weight_needed = np.zeros(len(items.n_words), np.int64)
        seeds = []
        for item, (n_words, min_score) in enumerate(
            zip(items.n_words, items.min_scores)
        ):
            pairs = np.arange(*items.bounds[item : item + 2])
            if n_words < min_item_words:
                pairs = pairs[:0]
                intact_weight = 0
                required_weight = 0
            elif items.is_long[item]:
                intact_weight = min_intact_pair_weight(min_score)
                required_weight = _PAIR_WEIGHTS.sum() * _SEEDS_PER_PASSAGE
            else:
                pairs = pairs[items.weights[pairs] == MATCH_SCORE]
                intact_weight = MATCH_SCORE * min_intact_ngrams(
                    n_words, min_score, _SEED_WORDS
                )
                required_weight = min(intact_weight, MATCH_SCORE * _SEEDS_PER_PASSAGE)
            pairs_by_freq_desc = pairs[
                np.argsort(frequencies[items.numbers[pairs]], kind="stable")[::-1]
            ]
            seeds.append(
                pairs_by_freq_desc[
                    np.cumsum(items.weights[pairs_by_freq_desc])
                    > intact_weight - required_weight
                ]
            )
            self._weight_needed[item] = required_weight
        seed_indices = np.concatenate(seeds)
        self._seed_bounds = lengths_to_offsets(np.array(list(map(len, seeds))))
        self._seeds = items.numbers[seed_indices]
        self._weights = items.weights[seed_indices]
        self._item_of_seed = offsets_to_segment_ids(self._seed_bounds)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the leaks found in one partition of documents."""
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                if alignments := self._best_alignments(
                    hash_words(split_normalized_words(texts))
                ):
                    (row, item), (score, start, end) = np.transpose(
                        list(alignments)
                    ), np.transpose(list(alignments.values()))
                    yield pa.record_batch(
                        {name: batch[name][rows].take(row) for name in DOCUMENT_KEY}
                        | {
                            "item_id": self._items.item_ids.take(item),
                            "similarity": score
                            / (MATCH_SCORE * self._items.n_words[item]),
                            "first_word": start,
                            "n_words": end - start,
                        }
                    )

    def _best_alignments(
        self, words: TextHashes
    ) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Return the best (score, start, end) for each (text, item) that reaches the item's minimum score."""
        items, alignments = self._items, {}
        for row, item, first_hit, last_hit in self._passages(words):
            text_start, text_end = words.bounds[row : row + 2]
            offset = max(first_hit - self._reach[item], text_start)
            passage = words.values[offset : min(last_hit + self._reach[item], text_end)]
            score, start, end = align(
                items.words.values[slice(*items.words.bounds[item : item + 2])], passage
            )
            if (
                score >= items.min_scores[item]
                and score > alignments.get((row, item), (0,))[0]
            ):
                alignments[row, item] = (
                    score,
                    offset - text_start + start,
                    offset - text_start + end,
                )
        return alignments

    def _passages(self, words: TextHashes) -> Iterator[tuple[int, int, int, int]]:
        """Join the texts' word pairs with the seeds and yield (text, item, first hit, last hit) per dense cluster."""
        pair_ids, positions = self._items.locate(words)
        positions = positions[np.argsort(pair_ids)]
        pair_offsets = lengths_to_offsets(
            np.bincount(pair_ids, minlength=self._items.n_distinct)
        )
        hits_per_seed = np.diff(pair_offsets)[self._seeds]
        word_to_row = offsets_to_segment_ids(words.bounds)

        for item_slice in slices_by_size(
            segment_sums(hits_per_seed, self._seed_bounds), _HITS_AT_ONCE
        ):
            seeds = np.arange(
                self._seed_bounds[item_slice.start], self._seed_bounds[item_slice.stop]
            )
            hit_positions = positions[
                concat_ranges(pair_offsets[self._seeds[seeds]], hits_per_seed[seeds])
            ]
            if not len(hit_positions):
                continue
            hit_seeds = np.repeat(seeds, hits_per_seed[seeds])
            order = np.argsort(self._item_of_seed[hit_seeds] << 32 | hit_positions)
            hit_seeds = hit_seeds[order]
            hit_positions = hit_positions[order]
            hit_items = self._item_of_seed[hit_seeds]
            hit_rows = word_to_row[hit_positions]

            is_boundary = (
                (np.diff(hit_items) != 0)
                | (np.diff(hit_rows) != 0)
                | (np.diff(hit_positions) > self._reach[hit_items[1:]])
            )
            cluster_offsets = np.concatenate(
                [[0], np.flatnonzero(is_boundary) + 1, [len(hit_seeds)]]
            )
            required_weights = self._weight_needed[hit_items[cluster_offsets[:-1]]]
            for cluster in np.flatnonzero(
                segment_sums(self._weights[hit_seeds], cluster_offsets)
                >= required_weights
            ):
                start, stop = cluster_offsets[cluster : cluster + 2]
                if (
                    self._weights[list(set(hit_seeds[start:stop].tolist()))].sum()
                    >= required_weights[cluster]
                ):
                    yield hit_rows[start], hit_items[start], hit_positions[
                        start
                    ], hit_positions[stop - 1]
