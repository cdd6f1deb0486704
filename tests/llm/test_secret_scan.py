"""Tests for secret scanning. All credentials are fake, and most are randomly generated."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from leadfunnel.llm import queries
from leadfunnel.llm.secret_scan import SecretScanner, find_secrets
from tests.comparison import bag, collect_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text

_BASE62 = string.ascii_letters + string.digits
_CONTEXTS = [
    "Authorization: Bearer {}\n",
    'client = connect(host, credential="{}")',
    "the access key is {} and expires soon",
    "postgres://admin:{}@db.example.com/main",
    "export SIGNING_KEY={}",
]


def random_string(rng: random.Random, length: int, alphabet: str = _BASE62) -> str:
    return "".join(rng.choices(alphabet, k=length))


def find_known_secret_patterns(text: str) -> list[tuple[int, int, str, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = [
        (
            "assign",
            [
                m.span()
                for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
                if len(m[2]) >= 8
            ],
        ),
        (
            "access",
            [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        ),
        ("hex", [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]),
    ]
    return sorted(
        (start, order, kind, end)
        for order, (kind, spans) in enumerate(spans_by_kind)
        for start, end in spans
    )


def test_known_patterns_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = "token Api_Key PASSWD \u017fecret to\u212aen = : ' 😀 AKIA ABCD12 0123456789abcdef x1.".split()
    fragments += [" ", "\n", "="]
    rows = [(n, "".join(rng.choices(fragments, k=150))) for n in range(300)]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (500, f"{generate_text(rng, 400_000)} AKIA{'7' * 12}"),
        (501, "token=" * 100_000),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id, text):
        matches = find_known_secret_patterns(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in matches
        )
        counts = Counter(m[2] for m in matches)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    def drop_novel_spans(spans: str) -> str:
        return ",".join(
            span for span in spans.split(",") if not span.startswith("novel")
        )

    result = collect_tuples(queries.secret_scan(spark, str(tmp_path)))
    assert Counter((*row[:5], drop_novel_spans(row[5])) for row in result) == Counter(
        build_expected_row(*row) for row in rows
    )
    assert all(sum(row[column] for row in result) > 3 for column in (1, 2, 3))


def test_assignment_span_covers_name_and_value():
    text = f"😀 db_PASSWORD = 'abcdefgh' secret=short token:{'0f' * 16}"
    assert [
        (kind, text[start:end]) for kind, start, end in SecretScanner().scan(text)
    ] == [
        ("assign", "PASSWORD = 'abcdefgh"),
        ("assign", f"token:{'0f' * 16}"),
        ("hex", "0f" * 16),
    ]


@pytest.mark.parametrize("alphabet", [_BASE62, f"{_BASE62}+/", "0123456789ABCDEF"])
def test_detects_random_keys_in_sensitive_contexts(alphabet):
    rng = random.Random(2)
    scanner = SecretScanner()
    n_detected = 0
    for context in _CONTEXTS * 60:
        allowed_chars = alphabet.replace("/", "") if "://" in context else alphabet
        key = random_string(rng, rng.choice([20, 32, 40, 64, 200]), allowed_chars)
        text = (
            f"{generate_text(rng, 50)} {context.format(key)} {generate_text(rng, 50)}"
        )
        n_detected += [text[start:end] for _, start, end in scanner.scan(text)] == [key]
    assert n_detected >= 297


@pytest.mark.parametrize(
    "harmless",
    [
        "key = getDefaultCredentialProvider()",
        "Authorization: Bearer replaceWithYourAccessToken",
        "signing key: a1a1a1a1a1a1a1a1a1a1a1a1",
        "zorblaxQuuxFrobnicatorOld = 1\nkey = zorblaxQuuxFrobnicator",
        "zorblax9Quux4Frobnicator7Old = 1\nkey = zorblax9Quux4Frobnicator7",
        "key = oauth2authorization4credential",
        "the parcel number is 7GxP2mQv9LsT4bWz8RkD",
        "the author is 7GxP2mQv9LsT4bWz8RkD",
    ],
)
def test_ignores_identifiers_placeholders_and_strings_outside_sensitive_contexts(
    harmless,
):
    assert SecretScanner().scan(harmless) == []


def test_detects_every_line_of_key_block_and_both_occurrences_of_repeated_key(spark):
    rng = random.Random(3)
    key_block = "\n".join(random_string(rng, 64) for _ in range(5))
    key = random_string(rng, 30)
    secrets_df = find_secrets(
        create_documents_df(
            spark, [(1, f"é PRIVATE KEY\n{key_block}"), (2, f"key {key} key {key}")]
        )
    )
    assert bag(secrets_df.selectExpr("doc_id", "inline(spans)")) == Counter(
        [
            *((1, "novel", 14 + 65 * n, 78 + 65 * n) for n in range(5)),
            (2, "novel", 4, 34),
            (2, "novel", 39, 69),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []
