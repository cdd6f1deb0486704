"""Helpers for processing Arrow batches of text in bounded-size chunks within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Processing a chunk takes up to 40x its size in intermediate arrays.
_CHUNK_BYTES = 1024 * 1024
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment independently of the others. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size is at most `limit` plus the size of their last element."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, chunk) pairs for a batch, without splitting individual texts.

    Nulls become empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    for row_slice in slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_BYTES
    ):
        chunk = texts[row_slice].fill_null("")
        try:
            chunk.validate(full=True)
        except pa.ArrowInvalid:
            chunk = pa.array(
                [
                    text.decode(errors="replace")
                    for text in as_list(chunk.cast(pa.large_binary()))
                ]
            )
        yield row_slice, chunk


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all texts, and the offsets of each text within it."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer[offsets[0] : offsets[-1]], np.uint8),
        offsets - offsets[0],
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def apply_text_udf(
    text: Column | str,
    result_type: str,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Apply an Arrow UDF to a text column. Each task calls `make_transform` once and runs the result on each chunk."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            yield from (transform(chunk) for _, chunk in iter_text_chunks(texts))

    _set_default_batch_size(SparkSession.active())
    return F.arrow_udf(transform_batches, result_type)(text)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's record batches. It may yield any number of output batches."""
    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks unless already configured. The JVM and Python both hold copies of a batch."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * _CHUNK_BYTES)
