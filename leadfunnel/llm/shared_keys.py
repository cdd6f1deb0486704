"""Find rare duplicates in a very large set of keys by shuffling packed binary blocks instead of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadfunnel.llm.batches import as_list, map_arrow_batches, concat_ranges
from leadfunnel.llm.words import mix64
from leadfunnel.session import get_shuffle_partitions

_KEYS_PER_BUCKET = 400_000
_ENTRY_BYTES = 16

KeyExtractor = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]


def find_shared_keys(
    df: DataFrame, extract_keys: KeyExtractor, expected_keys: int
) -> DataFrame:
    """Return `key` and `owner` for every occurrence of a duplicate key.

    `extract_keys` maps a partition's batches to arrays of random 64-bit keys and their 64-bit owners. To avoid skew
    from hot keys, at most three entries per key from each array go to the key's own bucket; the rest are salted.
    Which entries are salted depends on row order, so the order must be deterministic across task retries.
    """
    n_buckets = max(
        expected_keys // _KEYS_PER_BUCKET, 2 * get_shuffle_partitions(df.sparkSession)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_buckets(keys, owners, n_buckets)
            for keys, owners in extract_keys(batches)
            if len(keys)
        )

    blocks = map_arrow_batches(df, pack_partition, "bucket long, entries binary")
    return blocks.groupBy("bucket").applyInArrow(
        _find_duplicate_entries, "key long, owner long"
    )


def _pack_buckets(
    keys: np.ndarray, owners: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    entries = np.column_stack([keys, owners]).take(
        np.argsort(keys, kind="stable"), axis=0
    )
    # Leave two entries unsalted and salt the rest only if two or more remain, so both buckets detect the duplicate.
    counts = _run_lengths(entries[:, 0])
    is_salted = (np.repeat(counts, counts) >= 4) & (concat_ranges(0, counts) >= 2)
    salt = np.bitwise_xor.reduce(keys) ^ owners[0]
    buckets = mix64((entries[:, 0] + is_salted * salt).view(np.uint64)) % n_buckets

    bucket_order = np.argsort(
        buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
    )
    entry_bytes = entries.take(bucket_order, axis=0).view(np.uint8)
    buckets = buckets[bucket_order].astype(np.int64)
    offsets = np.cumsum([0, *_run_lengths(buckets)])
    # Transpose into byte planes so the owners' high bytes are contiguous and compress to almost nothing.
    blocks = [entry_bytes[start:stop].T.tobytes() for start, stop in pairwise(offsets)]
    return pa.record_batch({"bucket": buckets[offsets[:-1]], "entries": blocks})


def _find_duplicate_entries(bucket: pa.Table) -> pa.Table:
    byte_planes = [
        np.frombuffer(block, np.uint8).reshape(_ENTRY_BYTES, -1)
        for block in as_list(bucket["entries"])
    ]
    keys, owners = np.ascontiguousarray(np.hstack(byte_planes).T).view(np.int64).T
    key_order = np.argsort(keys)
    counts = _run_lengths(keys[key_order])
    duplicate_indices = key_order[np.repeat(counts > 1, counts)]
    return pa.table(
        {"key": keys[duplicate_indices], "owner": owners[duplicate_indices]}
    )


def _run_lengths(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(
        np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1,
        prepend=0,
        append=len(sorted_values),
    )
