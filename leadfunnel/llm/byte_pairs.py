"""Byte-level BPE encoding and decoding, implemented as queries on a per-task DuckDB database."""

from __future__ import annotations

import base64
import hashlib
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.batches import (
    as_list,
    lengths_to_offsets,
    apply_text_udf,
    offsets_to_segment_ids,
    concat_ranges,
    slices_by_size,
    to_struct_array,
)
from leadfunnel.llm.word_cache import WordCache, build_gpt2_split_table

# Pre-tokenization pattern for GPT-2-style vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds one token and the next token. Every iteration joins the rows to the merge table and merges the
# leftmost lowest-rank pair in each word. A word is done when it has no mergeable pairs left.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, position, token, next_token, is_done) AS (
    SELECT word, position, token, next_token, false FROM single_bytes
    UNION ALL (
        WITH unfinished AS (SELECT * FROM tokens WHERE NOT is_done),
        chosen AS (
            SELECT word,
                   min((rank::BIGINT << 32) + position) AS choice,
                   (choice >> 32)::INTEGER AS merged,
                   (choice & 4294967295)::INTEGER AS place
            FROM unfinished JOIN merges ON pair = (token::BIGINT << 32) + next_token
            GROUP BY word
        )
        SELECT word,
               if(position > place, position - 1, position),
               if(position = place + 1, merged, token),
               if(position = place - 1, merged, next_token),
               choice IS NULL
        FROM unfinished LEFT JOIN chosen USING (word)
        WHERE position IS DISTINCT FROM place
    )
)
SELECT word, token FROM tokens WHERE is_done ORDER BY word, position
"""

DECODE_SQL = """
SELECT list(spelling ORDER BY position) AS spellings
FROM encoded LEFT JOIN vocabulary USING (token)
GROUP BY stretch
ORDER BY stretch
"""

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROWS_PER_QUERY = 125_000
_TOKENS_PER_SEGMENT = 4096
# Each merge takes one iteration, so words longer than this are encoded in overlapping windows.
_WINDOW_BYTES = 96
_WINDOW_STRIDE = 64


@dataclass(frozen=True)
class BytePairVocabulary:
    """A BPE vocabulary with DataFrame operators for encoding and decoding. Merge ranks are also the token ids.

    Rows are processed independently, without a shuffle, so `doc_id` may be null or duplicated. Null text is treated
    as empty. There are no special tokens. The ids match those of tiktoken's `encode_ordinary`.
    """

    ranks: dict[bytes, int]
    newer_characters: frozenset[str]

    @classmethod
    def load(cls, path: str) -> BytePairVocabulary:
        """Load a rank file with one base64 token and its rank per line. All 256 single bytes must be tokens."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            _newer_characters(),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document, returning `doc_id` and the integer array `ids`."""
        return docs.select(
            "doc_id",
            apply_text_udf(
                "text", "array<int>", lambda: BytePairCodec(self).encode
            ).alias("ids"),
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `ids`, returning `doc_id` and the `decoded` bytes. Null arrays count as empty; unknown ids raise."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(BytePairCodec(self).decode, batches)

        return encoded_df.select(
            "doc_id", F.arrow_udf(decode_batches, "binary")("ids").alias("decoded")
        )

    def round_trip(self, docs: DataFrame, keep_ids: bool = True) -> DataFrame:
        """Encode and decode in one task, returning `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and `ids`.

        `ids` is omitted if `keep_ids` is false. The ids are hashed as little-endian unsigned 32-bit integers.
        The digests alone are enough to verify that two runs match and that the encoding is lossless.
        """

        def make_transform() -> Callable[[pa.Array], pa.Array]:
            codec = BytePairCodec(self)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = codec.encode(texts)
                values = ids.values.to_numpy().astype("<u4")
                offsets = ids.offsets.to_numpy().astype(np.int64)
                return to_struct_array(
                    n_tokens=np.diff(offsets),
                    ids_sha256=_sha256(
                        [values[start:stop] for start, stop in pairwise(offsets)]
                    ),
                    decoded_sha256=_sha256(as_list(codec.decode(ids))),
                    **({"ids": ids} if keep_ids else {}),
                )

            return encode_and_decode

        result_type = (
            "n_tokens long, ids_sha256 string, decoded_sha256 string"
            + ", ids array<int>" * keep_ids
        )
        result_col = apply_text_udf("text", result_type, make_transform)
        return docs.select("doc_id", result_col.alias("results")).select(
            "doc_id", "results.*"
        )


class BytePairCodec:
    """Per-task codec backed by a single-threaded, in-memory DuckDB database. Each query has a bounded row count."""

    def __init__(self, vocabulary: BytePairVocabulary):
        self._ranks = ranks = vocabulary.ranks
        self._newer_characters = vocabulary.newer_characters
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        merges = {
            ranks[token[:split_index]] << 32 | ranks[token[split_index:]]: rank
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        }
        self._database.from_arrow(
            pa.table(
                {
                    "pair": pa.array(merges.keys(), pa.int64()),
                    "rank": pa.array(merges.values(), pa.int32()),
                }
            )
        ).create("merges")
        self._database.from_arrow(
            pa.table(
                {"token": pa.array(ranks.values(), pa.int32()), "spelling": list(ranks)}
            )
        ).create("vocabulary")
        self._cache = WordCache(build_gpt2_split_table())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.apply(self._split_and_encode, texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = ids.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        segment_offsets = np.union1d(
            offsets, np.arange(0, len(tokens), _TOKENS_PER_SEGMENT)
        )
        decoded_chunks = [pa.array([], pa.binary())]
        for batch_slice in slices_by_size(np.diff(segment_offsets), _ROWS_PER_QUERY):
            batch_offsets = segment_offsets[batch_slice.start : batch_slice.stop + 1]
            columns = {
                "stretch": offsets_to_segment_ids(batch_offsets).astype(np.int32),
                "position": concat_ranges(0, np.diff(batch_offsets)).astype(np.int16),
                "token": tokens[batch_offsets[0] : batch_offsets[-1]],
            }
            decoded_chunks += pc.binary_join(
                self._query(DECODE_SQL, "encoded", columns)["spellings"], b""
            ).chunks
        decoded_segments = pa.concat_arrays(decoded_chunks)
        if decoded_segments.null_count:
            raise ValueError("an id is not in the vocabulary")
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.searchsorted(segment_offsets, offsets).astype(np.int32),
                decoded_segments,
            ),
            b"",
        )

    def _split_and_encode(self, fragments: list[str]) -> pa.ListArray:
        matches = pa.array(
            map(self._split, fragments), pa.list_(pa.binary()), size=len(fragments)
        )
        words = matches.values.dictionary_encode()
        ids = self._encode_words(as_list(words.dictionary)).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(matches.offsets), ids.values)

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._newer_characters.isdisjoint(text):
            return self._pattern.findall(text)
        masked_text = "".join(
            "\ufffd" if character in self._newer_characters else character
            for character in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Encode each word. Words already in the vocabulary skip merging, and long words are merged separately."""
        special_case_ids = {
            i: [self._ranks[word]] if word in self._ranks else self._merge_long(word)
            for i, word in enumerate(words)
            if word in self._ranks or len(word) > _WINDOW_BYTES
        }
        merged_ids = self._merge(
            [b"" if i in special_case_ids else word for i, word in enumerate(words)]
        )
        indices = np.arange(len(words))
        indices[list(special_case_ids)] = len(words) + np.arange(len(special_case_ids))
        return pa.concat_arrays(
            [merged_ids, pa.array(list(special_case_ids.values()), _TOKEN_IDS_TYPE)]
        ).take(indices)

    def _merge(self, words: list[bytes]) -> pa.ListArray:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        results = []
        for batch_slice in slices_by_size(lengths, _ROWS_PER_QUERY):
            tokens = self._byte_ranks[
                np.frombuffer(b"".join(words[batch_slice]), np.uint8)
            ]
            positions = concat_ranges(0, lengths[batch_slice]).astype(np.int32)
            columns = {
                "word": offsets_to_segment_ids(
                    lengths_to_offsets(lengths[batch_slice])
                ).astype(np.int32),
                "position": positions,
                "token": tokens,
                "next_token": pa.array(
                    np.roll(tokens, -1), mask=np.roll(positions, -1) == 0
                ),
            }
            merged = self._query(MERGE_PAIRS_SQL, "single_bytes", columns)
            offsets = lengths_to_offsets(
                np.bincount(
                    merged["word"].to_numpy(),
                    minlength=batch_slice.stop - batch_slice.start,
                )
            )
            results.append(
                pa.ListArray.from_arrays(
                    offsets.astype(np.int32), merged["token"].combine_chunks()
                )
            )
        return pa.concat_arrays(results)

    def _merge_long(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows, splicing them where both have the same token at the same offset.

        The result is exact: a token sequence is the encoding of its bytes if every adjacent pair is the encoding of
        its own bytes. A window with no shared token is re-encoded from progressively earlier token boundaries.
        """
        starts = range(0, len(word), _WINDOW_STRIDE)
        windows = list({word[start : start + _WINDOW_BYTES] for start in starts})
        window_cache = dict(zip(windows, self._merge(windows).to_pylist()))

        def encode_with_offsets(start: int, stop: int) -> list[tuple[int, int]]:
            window = word[start:stop]
            if window not in window_cache:
                window_cache[window] = self._merge([window])[0].as_py()
            return list(
                zip(
                    accumulate(
                        map(self._lengths.get, window_cache[window]), initial=start
                    ),
                    window_cache[window],
                )
            )

        encoded: list[tuple[int, int]] = []
        for start in starts:
            stop, lookback = start + _WINDOW_BYTES, 4
            while True:
                window_tokens = encode_with_offsets(start, stop)
                overlap = set(window_tokens).intersection(
                    encoded[bisect_left(encoded, (start,)) :]
                )
                if overlap or start == 0:
                    break
                start, lookback = encoded[-lookback:][0][0], 2 * lookback
            splice_point = min(overlap, default=(0,))
            encoded[bisect_left(encoded, splice_point) :] = window_tokens[
                bisect_left(window_tokens, splice_point) :
            ]
        return [token for _, token in encoded]

    def _query(self, statement: str, table_name: str, columns: dict) -> pa.Table:
        self._database.register(table_name, pa.table(columns))
        return self._database.sql(statement).to_arrow_table()


def _sha256(values: list) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in values], pa.string()
    )


def _newer_characters() -> frozenset[str]:
    """Return the letters and digits added after tiktoken's Unicode version, which tiktoken splits as symbols."""
    pattern = r"[\p{L}\p{N}]"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    alphanumeric_chars = "".join(regex.findall(f"{pattern}+", all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "letters", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alphanumeric_chars) - frozenset(
        bytes(encoding.encode_ordinary(alphanumeric_chars)).decode()
    )
