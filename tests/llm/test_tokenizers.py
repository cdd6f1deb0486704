"""Test token IDs, token counts and record files against the reference tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import hypothesis
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from leadfunnel.llm import queries, word_cache
from leadfunnel.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, BytePairVocabulary
from leadfunnel.llm.checksums import Crc32c
from leadfunnel.llm.tables import get_tokenizer_path
from leadfunnel.llm.token_counts import UnigramTokenCounter, count_tokens
from leadfunnel.llm.token_records import (
    ByteLevelEncoder,
    RecordFramer,
    TokenRecordStore,
)
from tests.comparison import bag, collect_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((n, generate_text(random.Random(n), 40 * n)) for n in range(30)),
]
LONG_ROW = (60, generate_text(random.Random(60), 400_000))

_EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\u00a0\u2003\x1c'.,-a1à", "  ", "\r\n", "'s", "the"]
)
TEXT_BATCHES = st.lists(
    st.lists(_EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=20).map("".join),
    max_size=12,
)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary.load(get_tokenizer_path(queries.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BytePairCodec(vocabulary)


@pytest.fixture(scope="module")
def ranked_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@hypothesis.settings(deadline=None, max_examples=150)
@hypothesis.given(texts=TEXT_BATCHES)
def test_bpe_matches_tiktoken_and_round_trips(codec, ranked_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(ranked_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_bpe_matches_tiktoken_on_long_words(codec, ranked_ids):
    rng = random.Random(1)
    texts = [
        prefix + unit * 3001
        for unit in [*"a -.0語\n", "ha", "abc"]
        for prefix in ("", " ")
    ]
    texts += [
        generate_text(rng, 4000).replace(" ", ""),
        "".join(rng.choice("ao") * rng.randint(1, 150) for _ in range(60)),
    ]
    texts += ["x" * length for length in range(90, 200)]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(ranked_ids, texts))


def test_full_word_cache_does_not_affect_encoding(codec, ranked_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 5000)
    for _, text in ROWS[-20:]:
        assert codec.encode(pa.array(["skipped", text])[1:]).to_pylist() == [
            ranked_ids(text)
        ]


def test_document_round_trip_is_lossless(spark, vocabulary, ranked_ids):
    def build_expected_row(doc_id, text):
        ids = ranked_ids(text)
        text_bytes = (text or "").encode()
        return (
            doc_id,
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text_bytes).hexdigest(),
        )

    rows = [*ROWS, LONG_ROW]
    assert bag(
        vocabulary.round_trip(create_documents_df(spark, rows), keep_ids=False)
    ) == Counter(build_expected_row(*row) for row in rows)
    decoded_df = vocabulary.decode(vocabulary.encode(create_documents_df(spark, ROWS)))
    assert bag(decoded_df) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in ROWS
    )


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_ids(codec):
    assert codec.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"",
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[1, 99_999]], pa.list_(pa.int32())))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.RECORD_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return ByteLevelEncoder(
        Path(get_tokenizer_path(queries.RECORD_TOKENIZER)).read_text(encoding="utf-8")
    )


@hypothesis.settings(deadline=None, max_examples=300)
@hypothesis.given(texts=TEXT_BATCHES)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


@pytest.fixture
def records(spark, output):
    store = TokenRecordStore(output.child("with space"))
    store.write(
        create_documents_df(spark, ROWS),
        get_tokenizer_path(queries.RECORD_TOKENIZER),
        end_id=70_000,
        file_bytes=20_000,
    )
    return store


def test_record_files_can_be_read_sequentially_without_index(
    records, tmp_path, library_ids
):
    files = sorted(tmp_path.glob("output/*/records/*"))
    data = b"".join(map(Path.read_bytes, files))
    parsed_records = []
    framer = RecordFramer()
    while data:
        end = 16 + struct.unpack_from("<Q", data)[0]
        (payload,), data = framer.unframe([data[:end]]), data[end:]
        doc_id, has_doc_id, _ = struct.unpack_from("<q?B", payload)
        parsed_records.append((doc_id if has_doc_id else None, payload[10:]))
    assert len(files) > 3
    assert [doc_id for doc_id, _ in parsed_records] == [
        None,
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    assert Counter(parsed_records) == Counter(
        (doc_id, pack_token_ids([*library_ids(text), 70_000])) for doc_id, text in ROWS
    )
    assert bag(records.read().select("doc_id", "ids")) == Counter(parsed_records)


def test_shuffled_index_preserves_records_and_is_deterministic_per_seed(records):
    first_rows, same_seed_rows, other_seed_rows = (
        collect_tuples(records.read(records.shuffled_index(seed))) for seed in (1, 1, 2)
    )
    assert first_rows == same_seed_rows != other_seed_rows
    assert Counter(first_rows) == Counter(other_seed_rows) == bag(records.read())


def test_read_reports_corrupt_file_and_write_rejects_existing_output(
    spark, records, tmp_path
):
    corrupt_file = min(tmp_path.glob("output/*/records/*"))
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-1])
    with pytest.raises(Exception, match=f"{corrupt_file.name}, offset .* damaged"):
        records.read().collect()
    with pytest.raises(FileExistsError):
        records.write(
            create_documents_df(spark, []),
            get_tokenizer_path(queries.RECORD_TOKENIZER),
            end_id=2,
        )


def test_unframe_detects_bit_flip_in_any_byte():
    framer = RecordFramer()
    (record,) = framer.frame([b"payload"])
    # Synthetic corrupt records, each with one bit flipped at a different byte offset.
    corrupt_records = [
        record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for offset in range(len(record))
    ]
    assert framer.unframe([record, *corrupt_records, b""]) == [
        b"payload",
        *[None] * len(corrupt_records),
        None,
    ]


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


@hypothesis.settings(deadline=None)
@hypothesis.given(st.lists(st.binary(max_size=300), max_size=12))
@hypothesis.example([b"", random.Random(1).randbytes(70_001), bytes(9)])
def test_crc32c_matches_bitwise_reference(messages):
    assert Crc32c().of(messages).tolist() == list(map(bitwise_crc32c, messages))


def test_framed_record_contains_masked_crc32c_check_value():
    def mask_crc(checksum: int) -> int:
        return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32

    expected = struct.pack(
        "<QI9sI",
        9,
        mask_crc(bitwise_crc32c(struct.pack("<Q", 9))),
        b"123456789",
        mask_crc(0xE3069283),
    )
    assert RecordFramer().frame([b"123456789"]) == [expected]


def test_start_offsets_and_checksums_match_token_ids_across_files(
    spark, tmp_path, settings, library_ids
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = sorted(
        {
            doc_id: text for doc_id, text in [*ROWS, LONG_ROW] if doc_id is not None
        }.items()
    )
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sequences = [[*library_ids(text), 2] for _, text in rows]
    assert sorted(collect_tuples(queries.token_records(spark, str(tmp_path)))) == [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, _), ids, start in zip(
            rows, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]


def make_reference_unigram_counter(model: bytes):
    """Return a token counter backed by the `tokenizers` unigram model, which builds the full segmentation."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    normal_ids = [
        i
        for i in range(len(processor))
        if not (
            processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
        )
    ]
    scored_pieces = [
        (processor.id_to_piece(i), processor.get_score(i)) for i in normal_ids
    ]
    unigram = models.Unigram([("\U0010ffff" * 9, 0.0), *scored_pieces], 0, False)
    has_byte_fallback = any(map(processor.is_byte, range(len(processor))))

    def count(text: str | None) -> int:
        tokens = unigram.tokenize(processor.normalize(text or ""))
        return sum(
            len(token.value.encode()) if token.id == 0 and has_byte_fallback else 1
            for token in tokens
        )

    return count


@pytest.fixture(scope="module")
def counters():
    model = Path(get_tokenizer_path(queries.SCORED_PIECES)).read_bytes()
    return UnigramTokenCounter(model), make_reference_unigram_counter(model)


@hypothesis.settings(deadline=None, max_examples=100)
@hypothesis.given(texts=TEXT_BATCHES)
def test_token_counts_match_best_segmentation_length(counters, texts):
    counter, reference_counter = counters
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_counter, texts)
    )


def test_count_tokens_matches_reference_per_document(spark, counters):
    rows = [*ROWS, LONG_ROW, (61, "ab" * 100_000)]
    counts_df = count_tokens(
        create_documents_df(spark, rows), get_tokenizer_path(queries.SCORED_PIECES)
    )
    assert bag(counts_df) == Counter(
        (doc_id, counters[1](text)) for doc_id, text in rows
    )


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a serialised SentencePiece unigram model containing the given pieces plus `<unk>`."""
    typed_pieces = [
        ("<unk>", 0.0, 2),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    entries = [
        b"\n%c%s\x15%s\x18%c" % (len(p.encode()), p.encode(), struct.pack("<f", s), t)
        for p, s, t in typed_pieces
    ]
    return b"".join(b"\n%c%s" % (len(entry), entry) for entry in entries)


def test_counts_match_both_libraries_on_ties_and_consecutive_unknowns():
    # Each score is the negated piece length, so all segmentations tie.
    model = build_unigram_model(
        {
            piece: -len(piece)
            for piece in ["▁", "a", "b", "ab", "ba", "abb", "▁aa", "bbab"]
        }
    )
    rng = random.Random(3)
    texts = ["".join(rng.choices("aaabbb ?", k=rng.randrange(30))) for _ in range(500)]
    counts = UnigramTokenCounter(model).count(pa.array(texts)).to_pylist()
    assert counts == list(map(make_reference_unigram_counter(model), texts))
    assert counts == list(
        map(len, sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts))
    )


def test_queries_return_no_rows_for_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    for query in (
        queries.token_records,
        queries.token_counts,
        queries.byte_pair_round_trip,
    ):
        assert query(spark, str(tmp_path)).collect() == []
