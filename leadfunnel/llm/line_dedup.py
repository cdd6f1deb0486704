"""Line-level deduplication: remove later occurrences of runs of lines that repeat anywhere in a corpus.

Documents are encoded as sequences of line ids. For each line, their suffix array gives the longest run starting there
that also starts earlier in the corpus. Texts are split on `\\n`, and lines are matched exactly by a 128-bit digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    join_document_results,
)
from leadfunnel.llm.suffix_array import longest_earlier_repeats, build_suffix_array
from leadfunnel.operators.joins import salted_join
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import create_intermediate_folder, work_folder

# Shorter runs shared by only a few documents are treated as coincidental matches and kept.
MIN_RUN_CHARS = 40
# A line that appears in at least this many documents is boilerplate, regardless of its length.
MIN_DOCUMENTS = 5


def find_repeated_runs(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return later occurrences of maximal repeated runs: `doc_id`, `text_hash`, zero-based `first_line`, `n_lines`.

    A run is a duplicate if the same lines start at an earlier position, in the same document or in one with a smaller
    id. It is reported if its lines total at least `min_chars` characters, or if it has a non-blank line that appears
    in at least `min_documents` documents. Runs within a document may overlap.

    Null ids sort last, and texts with the same id are ordered by hash. Rows with the same id and text count as one
    document, so they aren't duplicates of each other. A null text has no lines.
    """
    output_folder = create_intermediate_folder(docs.sparkSession, "line-runs")
    with work_folder(docs.sparkSession) as work:
        lines = _find_repeated_lines(docs, min_chars, min_documents, work)
        repeats = longest_earlier_repeats(
            build_suffix_array(lines, work), lines.count(), work
        )
        maximal_runs = repeats.groupBy(F.expr("position + length - 1 AS last")).agg(
            F.min("position").alias("position")
        )
        runs = (
            maximal_runs.join(
                lines.selectExpr(
                    "position AS last", "chars_before + chars AS chars_through"
                ),
                "last",
            )
            .join(lines, "position")
            .filter(F.col("chars_through") - F.col("chars_before") >= min_chars)
            .selectExpr(
                *DOCUMENT_KEY,
                "line AS first_line",
                "int(last - position + 1) AS n_lines",
            )
        )
        return output_folder.write("runs", runs)


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the runs found by `find_repeated_runs`, returning `doc_id`, `text` and `n_lines_removed` per input row.

    A text with all its lines removed becomes empty, and a null text stays null.
    """
    deduplicated, removed_col = _strip_repeated_runs(
        docs.select("doc_id", "text"), min_chars, min_documents
    )
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        f"bigint(nvl(array_size({removed_col}.lines), 0)) AS n_lines_removed",
    )


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Rewrite texts as `deduplicate_lines` does, keeping all columns and dropping rows that the removal leaves blank."""
    deduplicated, removed_col = _strip_repeated_runs(docs, min_chars, min_documents)
    return deduplicated.filter(F.isnull(removed_col) | F.col("text").rlike(r"\S")).drop(
        removed_col
    )


def _strip_repeated_runs(
    docs: DataFrame, min_chars: int, min_documents: int
) -> tuple[DataFrame, str]:
    line_numbers = find_repeated_runs(docs, min_chars, min_documents).selectExpr(
        *DOCUMENT_KEY, "explode(sequence(first_line, first_line + n_lines - 1)) AS line"
    )
    lines_to_remove = line_numbers.groupBy(DOCUMENT_KEY).agg(
        F.collect_set("line").alias("lines")
    )
    joined, removed_col = join_document_results(
        docs, lines_to_remove, "left", may_be_few=False
    )
    # The outer transform only binds the split text to a name, so that it isn't split again for every line.
    stripped_text_expr = f"""
        transform(
            array(split(text, '\\n')),
            lines -> array_join(
                transform(array_except(sequence(0, size(lines) - 1), {removed_col}.lines), line -> lines[line]), '\\n'
            )
        )[0]"""
    return (
        joined.withColumn(
            "text", F.expr(f"if({removed_col} IS NULL, text, {stripped_text_expr})")
        ),
        removed_col,
    )


def _find_repeated_lines(
    docs: DataFrame, min_chars: int, min_documents: int, work: Folder
) -> DataFrame:
    """Return the lines that occur more than once as suffix array input sequences, with positions in corpus order.

    Most lines are unique and cannot be part of a repeated run, so they only act as sequence boundaries.
    Short boilerplate lines have `chars` set to `min_chars`, so that any run containing one meets the length threshold.
    """
    lines = work.write(
        "lines",
        select_keyed_text(docs)
        .selectExpr(*DOCUMENT_KEY, "posexplode(split(text, '\\n')) AS (line, content)")
        .withColumn("is_blank", ~F.col("content").rlike(r"\S"))
        .selectExpr(
            *DOCUMENT_KEY,
            "line",
            "is_blank",
            "length(content) AS chars",
            "unhex(md5(content)) AS digest",
        ),
    )
    boilerplate = (
        lines.filter(~F.col("is_blank") & (F.col("chars") < min_chars))
        .groupBy("digest")
        .agg(
            (F.count_distinct(F.struct(*DOCUMENT_KEY)) >= min_documents).alias(
                "is_boilerplate"
            )
        )
        .filter("is_boilerplate")
    )
    repeated_digests = (
        lines.groupBy("digest")
        .count()
        .filter("count > 1")
        .join(boilerplate.hint("merge"), "digest", "left")
    )
    line_ids = work.write(
        "line_ids",
        repeated_digests.drop("count").withColumn(
            "symbol", F.monotonically_increasing_id()
        ),
    )

    corpus_order = [F.col("doc_id").asc_nulls_last(), "text_hash"]
    document_window = "PARTITION BY doc_id, text_hash"
    sequence_window = "PARTITION BY doc_id, text_hash, sequence"
    indexed_lines = (
        salted_join(lines, line_ids, ["digest"], F.xxhash64(*DOCUMENT_KEY, "line"))
        .withColumn(
            "chars",
            F.when(F.col("is_boilerplate"), min_chars).otherwise(F.col("chars")),
        )
        .drop("digest", "is_boilerplate")
        .repartitionByRange(*corpus_order)
        .distinct()
        .selectExpr(
            "*",
            f"line - row_number() OVER ({document_window} ORDER BY line) AS sequence",
        )
        .selectExpr(
            "*",
            f"line - min(line) OVER ({sequence_window}) AS lines_before",
            f"max(line) OVER ({sequence_window}) - line AS lines_after",
            f"sum(chars) OVER ({sequence_window} ORDER BY line) - chars AS chars_before",
        )
        .sortWithinPartitions(*corpus_order, "line")
        .withColumn("position", F.monotonically_increasing_id())
    )
    bounds = ["position - lines_before AS start", "position + lines_after + 1 AS end"]
    return work.write(
        "sequences",
        indexed_lines.selectExpr(
            *DOCUMENT_KEY,
            "line",
            "chars",
            "chars_before",
            "position",
            "symbol",
            *bounds,
        ),
    )
