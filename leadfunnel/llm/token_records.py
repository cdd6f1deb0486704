"""Store token ids in files of length-delimited binary records, with an offset index for random access.

All numbers are little-endian. Records use TFRecord framing:

    uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload

The payload is `int64 doc_id | bool has_doc_id | uint8 bytes per id | ids`.
"""

from __future__ import annotations

import os
import posixpath
import struct
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from leadfunnel.llm.batches import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    map_arrow_batches,
    iter_text_chunks,
    slices_by_size,
)
from leadfunnel.llm.checksums import Crc32c
from leadfunnel.llm.documents import DOCUMENT_KEY, select_keyed_text
from leadfunnel.llm.word_cache import WordCache, build_gpt2_split_table
from leadfunnel.sources.folders import Folder

_PAYLOAD_HEADER_FORMAT = "<q?B"
# Added to the rotated CRC so that the checksum stays effective on data with embedded CRCs.
_CRC_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "file", "offset", "length")]
)
_RECORDS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "file", "offset", "n_tokens")),
        ("ids", pa.binary()),
    ]
)

_FILES_PER_TASK = 1_000_000
_BYTES_PER_READ_BATCH = 4 * 1024 * 1024
_WORDS_PER_CALL = 256


class TokenRecordStore:
    """A folder with record files under `records` and their Parquet index under `index`.

    Executors open the files through Arrow, so the folder must be on a shared mount, HDFS, S3 or GCS.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._records_uri = quote(
            folder.path("records").replace("s3a://", "s3://", 1), safe=":/@"
        )

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        file_bytes: int = 256 << 20,
    ) -> None:
        """Tokenize every row, append `end_id` and write the records in `doc_id` order. The folder must be empty.

        Null text is treated as empty, so its record holds only the end id. Null ids sort first. Duplicate rows each
        get a record, and rows with the same id are ordered by text hash. Files roll over at the first record
        boundary at or after `file_bytes`.

        Each file is written under a temporary name and renamed when complete. Task retries are idempotent, writing
        the same bytes under the same names. The index is committed last, so it exists only if all the files do.
        """
        if self._folder.names():
            raise FileExistsError(f"{self._folder.root} is not empty")
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        uri = self._records_uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _write_files(
                _serialize(batches, ByteLevelEncoder(tokenizer_json), end_id),
                uri,
                file_bytes,
            )

        sorted_docs = select_keyed_text(docs).orderBy(DOCUMENT_KEY)
        self._folder.write(
            "index",
            map_arrow_batches(
                sorted_docs, write_partition, from_arrow_schema(_INDEX_SCHEMA)
            ),
        )

    def index(self) -> DataFrame:
        """Return each record's `doc_id`, `file` number, and `offset` and `length` in bytes."""
        return self._folder.read("index", from_arrow_schema(_INDEX_SCHEMA))

    def shuffled_index(self, seed: int) -> DataFrame:
        """Return the index in a random order determined only by the seed. The records themselves aren't shuffled."""
        return self.index().orderBy(
            F.xxhash64(F.lit(seed), "file", "offset"), "file", "offset"
        )

    def read(self, index: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index rows (all by default), in order. A corrupt record raises an error.

        Returns `doc_id`, `file`, `offset`, `n_tokens` and `ids`, packed as little-endian unsigned 32-bit integers.
        """
        uri = self._records_uri

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (fs, root), framer = FileSystem.from_uri(uri), RecordFramer()
            for batch in batches:
                for row_slice in slices_by_size(
                    batch["length"].to_numpy(), _BYTES_PER_READ_BATCH
                ):
                    records = _read_records(
                        fs, root, batch[row_slice].to_pylist(), framer
                    )
                    yield pa.RecordBatch.from_pylist(list(records), _RECORDS_SCHEMA)

        locations = (self.index() if index is None else index).select(
            "file", "offset", "length"
        )
        return map_arrow_batches(
            locations, read_partition, from_arrow_schema(_RECORDS_SCHEMA)
        )


def file_name(file_number: int) -> str:
    """Return the name of a record file. Names sort in record order."""
    return "part-{:06d}-{:06d}.records".format(*divmod(file_number, _FILES_PER_TASK))


class RecordFramer:
    """Adds and removes TFRecord framing in batches."""

    def __init__(self) -> None:
        self._crc = Crc32c()

    def frame(self, payloads: Sequence[bytes]) -> list[bytes]:
        """Frame each payload with its length and checksums."""
        lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
        parts = zip(
            lengths,
            self._masked_checksums(lengths),
            payloads,
            self._masked_checksums(payloads),
        )
        return list(map(b"".join, parts))

    def unframe(self, records: Sequence[bytes]) -> list[bytes | None]:
        """Return the payload of each record, or None if its length or either checksum is invalid."""
        payloads = [
            record[struct.calcsize("<QI") : -struct.calcsize("<I")]
            for record in records
        ]
        comparisons = zip(payloads, self.frame(payloads), records)
        return [
            payload if expected == record else None
            for payload, expected, record in comparisons
        ]

    def _masked_checksums(self, messages: Sequence[bytes]) -> list[bytes]:
        checksums = self._crc.of(messages)
        return [
            struct.pack("<I", masked)
            for masked in (
                (checksums >> 15 | checksums << 17) + _CRC_MASK_DELTA
            ).tolist()
        ]


class ByteLevelEncoder:
    """Wraps a byte-level tokenizer from the `tokenizers` library. Special token strings are encoded as plain text."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            tokenizer.normalizer is not None
            or not (
                isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
                and pre_tokenizer.use_regex
            )
            or pre_tokenizer.add_prefix_space
            or not all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        ):
            raise ValueError(
                "only plain byte-level tokenizers, which never merge across words, are supported"
            )
        vocabulary = tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        # A byte-level vocabulary represents each byte as one character, so string length equals byte length.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache = WordCache(build_gpt2_split_table())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._cache.apply(self._encode_words, texts)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches, concatenating them wherever the pre-tokenizer would split them again."""
        data, word_offsets = get_bytes_and_offsets(pa.array(words, pa.large_string()))
        is_text_start = ~self._cache.may_cut[
            data[word_offsets[:-1] - 1], data[word_offsets[:-1]]
        ]
        is_text_start[::_WORDS_PER_CALL] = True
        texts = (
            "".join(words[start:stop])
            for start, stop in pairwise([*np.flatnonzero(is_text_start), len(words)])
        )
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for encoding in encodings]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _serialize(
    batches: Iterator[pa.RecordBatch], encoder: ByteLevelEncoder, end_id: int
) -> Iterator[tuple[int | None, bytes]]:
    id_dtype = np.dtype("<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4")
    end_id_bytes = np.array([end_id], id_dtype).tobytes()
    framer = RecordFramer()
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            encoded = encoder.encode(texts)
            ids = encoded.values.to_numpy().astype(id_dtype)
            doc_ids = batch["doc_id"][rows].to_pylist()
            headers = (
                struct.pack(
                    _PAYLOAD_HEADER_FORMAT,
                    doc_id or 0,
                    doc_id is not None,
                    id_dtype.itemsize,
                )
                for doc_id in doc_ids
            )
            bodies = (
                ids[start:stop].tobytes() + end_id_bytes
                for start, stop in pairwise(encoded.offsets.to_pylist())
            )
            yield from zip(
                doc_ids,
                framer.frame([header + body for header, body in zip(headers, bodies)]),
            )


def _write_files(
    records: Iterator[tuple[int | None, bytes]], uri: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write one task's records and yield the index entries of each completed file."""
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(root)
    file_number = TaskContext.get().partitionId() * _FILES_PER_TASK
    pending = next(records, None)
    while pending:
        temp_path = posixpath.join(root, f"_unfinished-{uuid.uuid4().hex}")
        index = []
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            while pending and (not index or stream.tell() < file_bytes):
                doc_id, record = pending
                index.append((doc_id, file_number, stream.tell(), stream.write(record)))
                pending = next(records, None)
        fs.move(temp_path, posixpath.join(root, file_name(file_number)))
        yield pa.record_batch(list(zip(*index)), schema=_INDEX_SCHEMA)
        file_number += 1


def _read_records(
    fs: FileSystem, root: str, locations: list[dict], framer: RecordFramer
) -> Iterator[dict]:
    """Yield the records at `locations` in the given order. Each file is opened once and read in offset order."""
    location_key, raw_records = itemgetter("file", "offset"), {}
    for file_number, file_locations in groupby(
        sorted(locations, key=location_key), itemgetter("file")
    ):
        with fs.open_input_file(posixpath.join(root, file_name(file_number))) as source:
            raw_records |= {
                location_key(loc): source.read_at(loc["length"], loc["offset"])
                for loc in file_locations
            }
    for loc, payload in zip(
        locations, framer.unframe([raw_records[location_key(loc)] for loc in locations])
    ):
        if payload is None:
            raise ValueError(
                f"{file_name(loc['file'])}, offset {loc['offset']}: the record is damaged"
            )
        doc_id, has_doc_id, bytes_per_id = struct.unpack_from(
            _PAYLOAD_HEADER_FORMAT, payload
        )
        ids = np.frombuffer(
            payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
        ).astype("<u4")
        yield loc | {
            "doc_id": doc_id if has_doc_id else None,
            "n_tokens": len(ids),
            "ids": ids.tobytes(),
        }
