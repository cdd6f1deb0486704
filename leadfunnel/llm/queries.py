"""Entry points that run each corpus operator with its production parameters, given `(spark, data_dir)`.

`data_dir` contains the tables `documents`, `labels`, `benchmark` and `pages`. Vocabularies are loaded from
TOKENIZER_DIR. Each `<NAME>_SQL` constant is a brute-force DuckDB reference query that tests compare the result with.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadfunnel.llm.byte_pairs import BytePairVocabulary
from leadfunnel.llm.decontamination import contamination_report
from leadfunnel.llm.html_text import extract_main_text
from leadfunnel.llm.jaccard_join import find_near_duplicate_groups
from leadfunnel.llm.line_dedup import deduplicate_lines
from leadfunnel.llm.quality import fit_quality_model, select_trusted_documents
from leadfunnel.llm.secret_scan import find_secrets
from leadfunnel.llm.sharding import assign_shards
from leadfunnel.llm.tables import read_corpus_table, get_tokenizer_path
from leadfunnel.llm.token_counts import count_tokens
from leadfunnel.llm.token_records import TokenRecordStore
from leadfunnel.operators.ranking import running_total
from leadfunnel.sources.scratch import create_scratch_folder

BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
RECORD_TOKENIZER = "byte_bpe_50k.json"
SCORED_PIECES = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
N_SHARDS = 40


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the runs of lines that occur earlier in the corpus."""
    return deduplicate_lines(_read_documents(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 90% Jaccard similarity on three-word shingles."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir),
        shingle_words=3,
        min_percent=90,
        count_links=True,
    )
    return groups.select(
        "doc_id", "n_shingles", "component_id", "component_size", "n_links"
    )


JACCARD_JOIN_SQL = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS lowered,
               regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words,
               generate_series(1, greatest(len(words) - 2, sign(len(words)))) AS starts,
               list_distinct([array_to_string(words[start : start + 2], ' ') FOR start IN starts]) AS shingles,
               len(shingles) AS n_shingles
        FROM documents
    ),
    postings AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM split),
    links AS (
        SELECT a.doc_id AS here, b.doc_id AS there FROM postings a JOIN postings b USING (shingle)
        GROUP BY here, there, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
    ),
    degrees AS (SELECT here AS doc_id, count(*) AS degree FROM links WHERE here <> there GROUP BY here),
    reach AS (SELECT doc_id, doc_id AS here FROM split UNION SELECT doc_id, there FROM reach JOIN links USING (here))
    SELECT doc_id, n_shingles, min(here) AS component_id, count(*) AS component_size, coalesce(degree, 0) AS n_links
    FROM split JOIN reach USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter decision, using documents labelled good as the trusted set."""
    docs = _read_documents(spark, data_dir)
    trusted = select_trusted_documents(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return fit_quality_model(trusted, docs).judge(docs)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to record files, read them back, and return each document's start offset and checksum."""
    folder = create_scratch_folder(spark, "token-records")
    store = TokenRecordStore(folder)
    store.write(
        _read_documents(spark, data_dir),
        get_tokenizer_path(RECORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    checksums = folder.write(
        "digests", store.read().withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    with_totals = running_total(checksums, "offset", "n_tokens", block=F.col("file"))
    return with_totals.selectExpr(
        "doc_id", "running_total - n_tokens AS start", "n_tokens", "ids_crc32"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path(SCORED_PIECES)
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    vocabulary = BytePairVocabulary.load(get_tokenizer_path(BYTE_PAIR_RANKS))
    return vocabulary.round_trip(_read_documents(spark, data_dir), keep_ids=False)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, verbatim or edited."""
    return contamination_report(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of each known secret kind, a digest of those spans, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != "novel")), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count (`law`), so `grown_shard` is null."""
    return assign_shards(_read_documents(spark, data_dir), N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
