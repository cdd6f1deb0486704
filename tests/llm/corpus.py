"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

_COMMON_WORDS = "the of and to in is that it with for".split()
_SYLLABLES = "ka lo mi ren tu sha vel dor ni qua bé zu".split()

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "text_hash node line lines position end digest root label shard slot size spans ids kept score verdict "
    "n_words n_tokens count owner item_id quality _salt _partition"
).split()

EDGE_CASE_DOCUMENTS: list[Document] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "\n\nNo\u00a0break\u2003here \u00a0 \u3000 x\x1c y\x85 z\n"),
    (
        905,
        "ÄÖÜ Straße 日本語のテキスト 😀 e\u0301 \x00 it's we'll 1234  end \U00011db0\U000323b0 ▁ ▁x",
    ),
    (906, "a <|endoftext|> b"),
    (907, "the same row twice, and long enough that its line would count as a run"),
    (907, "the same row twice, and long enough that its line would count as a run"),
    (908, "one id with two texts"),
    (908, "two texts with one id"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random text that mixes synthetic words with common English words."""
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to `text`."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_removed] = generate_text(rng, n_added).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    rows = list(rows)
    schema = pa.schema([(id_column, pa.int64()), ("text", pa.string())])
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in [*_CONFLICTING_COLUMNS, "with.dot"]
        if name != id_column
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)
