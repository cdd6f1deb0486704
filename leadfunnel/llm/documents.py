"""Document keys, and helpers for joining per-document results back to the input rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.operators.joins import is_broadcastable

# IDs may be null or duplicated, so the key combines ID and text hash. Rows with the same key are one document.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and the text."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    )


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows whose key isn't in `doc_keys`, a materialized table with the `DOCUMENT_KEY` columns."""
    return join_document_results(docs, doc_keys.select(DOCUMENT_KEY), "left_anti")[0]


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in `doc_keys`, a materialized table with the `DOCUMENT_KEY` columns."""
    return join_document_results(docs, doc_keys.select(DOCUMENT_KEY), "left_semi")[0]


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str, may_be_few: bool = True
) -> tuple[DataFrame, str]:
    """Join `results` to `docs` on the document key as one struct column. Return the DataFrame and that column's name.

    If `may_be_few` is set and `results` is measured to be small, it is broadcast so the texts aren't shuffled.
    Otherwise a shuffle hash join is used, which avoids sorting them.
    """
    struct_col = f"findings_{uuid.uuid4().hex}"
    strategy = (
        "broadcast" if may_be_few and is_broadcastable(results) else "shuffle_hash"
    )
    join_condition = F.expr(
        f"bigint(doc_id) <=> {struct_col}.doc_id AND xxhash64(text) = {struct_col}.text_hash"
    )
    return (
        docs.join(
            results.select(F.struct("*").alias(struct_col)).hint(strategy),
            join_condition,
            how,
        ),
        struct_col,
    )
