"""Detect credentials using known patterns and a compression-based check of strings near sensitive keywords.

Identifiers and placeholders consist of words found in their context or in an identifier dictionary, so they
compress well when the compressor is primed with both. A generated key is nearly incompressible.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from leadfunnel.llm.batches import apply_text_udf

SECRET_KINDS = ("assign", "access", "hex", "novel")

# Words commonly used in identifiers and placeholders in code and configuration.
COMMON_IDENTIFIERS = tuple("""
    access account address admin algorithm api application argument array authentication authorization backend base
    bearer bucket buffer builder cache callback certificate change class client cluster config configuration
    connection consumer container content context controller cookie create credential current customer data database
    decode default delete deploy development directory domain dummy enabled encode encryption endpoint environment
    error event example exception expiration expired factory fetch field file filter format from function generate
    handler hash header helper here host identifier identity index input insert instance interface internal invalid
    key length lifetime load local location login manager message method middleware missing model name number object
    options output parameter parse password path placeholder policy prefix primary private process production profile
    project properties provider public query random read redacted refresh region remote replace repository request
    required reset resolver resource response result rotation sample seconds secret security server service session
    settings shared signature signing source staging storage store string system target test timeout token type
    update user validate validation value variable verify version with write your
    abcdefghijklmnopqrstuvwxyz 01234567890
    """.split())

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

# Matches credential keywords, the userinfo part of a URL, and well-known token prefixes.
_SENSITIVE_KEYWORD_PATTERN = re.compile(
    r"(?i:key|secret|token|passw|passphrase|pwd|credential|auth(?:[^o]|oriz)|bearer|signature|session|cookie|private)"
    r"|://[\w.-]+:[^\s/@]+@|\b(?:gh[opsu]_|[rs]k[-_]|xox[abp]-|glpat-|AIza|eyJ)",
    re.ASCII,
)
_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_MIXED_CHARS_PATTERN = re.compile(r"[A-Za-z]\d|\d[A-Za-z]|[a-z][A-Z]")
_NUMBER_PATTERN = re.compile(r"\d+")
_IDENTIFIER_WORD_PATTERN = re.compile(
    r"[A-Z]?[a-z]{3,}|(?<![A-Za-z\d])[A-Z]{3,}(?![A-Za-z\d])"
)
_KEYWORD_WINDOW_CHARS = 64
_CONTEXT_CHARS = 1024

_COMPRESSION_LEVEL = 19
_CODE_TABLE_BYTES = 16
# Pad candidates because Zstandard stores tiny inputs uncompressed and doesn't search the last bytes for matches.
_PADDING = bytes(64)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = COMMON_IDENTIFIERS,
    min_novelty: float = 0.75,
) -> DataFrame:
    """Return `doc_id` and `spans` for each input row, with the (kind, start, end) spans sorted by start and kind.

    Offsets are in code points, and the end is exclusive. The kinds are:

    - `assign`: a name such as `password` with a value of eight or more characters, from the name to the value's end;
    - `access`: an access key id that starts with `AKIA`;
    - `hex`: 32 or more lower-case hex digits;
    - `novel`: any other string of 16 or more mixed characters, at or just after a sensitive keyword, whose size when
      compressed against its context and `identifiers` is at least `min_novelty` times that of a random string.

    Null text has no spans. Rows are scanned independently, without a shuffle, so ids may be null or duplicated.
    """
    result_type = "array<struct<kind: string, start: long, end: long>>"
    spans = apply_text_udf(
        "text", result_type, lambda: SecretScanner(identifiers, min_novelty).scan_all
    )
    return docs.select("doc_id", spans.alias("spans"))


class SecretScanner:
    """Scans individual texts or Arrow batches for secrets."""

    def __init__(
        self, identifiers: Sequence[str] = COMMON_IDENTIFIERS, min_novelty: float = 0.75
    ):
        case_variants = [
            "_".join(identifiers),
            "_".join(identifiers).upper(),
            "".join(map(str.title, identifiers)),
        ]
        self._identifiers = " ".join(case_variants)
        self._min_novelty = min_novelty

    def scan_all(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans of each text, using a vectorised prefilter to skip texts that can't match."""
        prefilter = "|".join(
            pattern.pattern
            for pattern in (
                _ACCESS_KEY_PATTERN,
                _HEX_PATTERN,
                _SENSITIVE_KEYWORD_PATTERN,
            )
        )
        spans: list[list[Span]] = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            spans[row] = self.scan(texts[row].as_py())
        return pa.array(spans, _SPANS_TYPE)

    def scan(self, text: str) -> list[Span]:
        """Return the secret spans of a single text."""
        regex_spans = [
            ("assign", *m.span())
            for m in _ASSIGNMENT_PATTERN.finditer(text)
            if len(m[1]) >= _MIN_ASSIGNED_CHARS
        ]
        regex_spans += [
            ("access", *m.span()) for m in _ACCESS_KEY_PATTERN.finditer(text)
        ]
        regex_spans += [("hex", *m.span()) for m in _HEX_PATTERN.finditer(text)]
        regex_spans.sort(key=_span_sort_key)
        return sorted(
            [*regex_spans, *self._novel_spans(text, regex_spans)], key=_span_sort_key
        )

    def novelty(self, candidate: str, context: str) -> float:
        """Return the candidate's compressed size relative to the minimum for a random string of the same length.

        The compression dictionary holds the identifiers and the context, with copies of the candidate removed.
        """
        filtered_context = _CANDIDATE_PATTERN.sub(
            lambda match: "" if match[0] == candidate else match[0], context
        )
        dict_content = f"{self._identifiers} {filtered_context}".encode()
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
        ).compress
        added_bytes = len(compress(_PADDING + candidate.encode() + _PADDING)) - len(
            compress(_PADDING + b" " + _PADDING)
        )
        # Random hex digits compress to half a byte each, plus the overhead of the code table.
        return added_bytes / min(len(candidate), _CODE_TABLE_BYTES + len(candidate) / 2)

    def _novel_spans(self, text: str, regex_spans: list[Span]) -> Iterator[Span]:
        starts = [start for _, start, _ in regex_spans]
        running_max_ends = list(
            accumulate((end for *_, end in regex_spans), max, initial=0)
        )
        prev_secret_end = None
        for match in _CANDIDATE_PATTERN.finditer(text):
            start, end = match.span()
            if running_max_ends[
                bisect_right(starts, start)
            ] >= end or not _looks_generated(match[0]):
                continue
            # Continuation lines of a key block and segments of a signed token directly follow the previous match.
            is_continuation = (
                prev_secret_end is not None and start - prev_secret_end <= 2
            )
            if is_continuation or _SENSITIVE_KEYWORD_PATTERN.search(
                text, max(start - _KEYWORD_WINDOW_CHARS, 0), end + 1
            ):
                context = text[max(start - _CONTEXT_CHARS, 0) : end + _CONTEXT_CHARS]
                if self.novelty(match[0], context) >= self._min_novelty:
                    prev_secret_end = end
                    yield "novel", start, end


def _looks_generated(candidate: str) -> bool:
    """Return whether a string mixes character classes and isn't an identifier (mostly words, at most one number)."""
    n_word_chars = sum(map(len, _IDENTIFIER_WORD_PATTERN.findall(candidate)))
    is_identifier = len(
        _NUMBER_PATTERN.findall(candidate)
    ) <= 1 and 5 * n_word_chars >= 3 * len(candidate)
    return bool(_MIXED_CHARS_PATTERN.search(candidate)) and not is_identifier


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span[1], SECRET_KINDS.index(span[0])
