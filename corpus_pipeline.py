"""Corpus pipeline from raw documents to verified token ids: filter, deduplicate, decontaminate and encode.

Each stage is a function of `(spark, docs, data_dir)` that runs on the full output of the previous stage. `data_dir`
holds the tables `documents`, `labels` and `benchmark`. All stages except the last preserve the input columns,
including any extra ones, and empty input produces empty output. Ids may be null or duplicated.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadfunnel.llm.byte_pairs import BytePairVocabulary
from leadfunnel.llm.decontamination import remove_contaminated
from leadfunnel.llm.jaccard_join import remove_near_duplicates
from leadfunnel.llm.line_dedup import remove_repeated_lines
from leadfunnel.llm.quality import fit_quality_model, select_trusted_documents
from leadfunnel.llm.queries import BYTE_PAIR_RANKS
from leadfunnel.llm.tables import read_corpus_table, get_tokenizer_path
from leadfunnel.session import build_session
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import create_scratch_folder, work_folder


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to those labelled as good."""
    trusted_df = select_trusted_documents(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return fit_quality_model(trusted_df, docs).keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence. Drop documents left blank and update `n_chars`."""
    deduped_df = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, of each group at 80% of five-word shingles. Wordless rows all stay."""
    return remove_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item. Rows with null text are kept."""
    return remove_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def byte_pair_encoding(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and decoded text. Null text counts as empty."""
    return BytePairVocabulary.load(get_tokenizer_path(BYTE_PAIR_RANKS)).round_trip(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("byte_pair_encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final output is kept, on shared storage."""
    with work_folder(spark) as work_dir:
        return create_scratch_folder(spark, "corpus").write(
            "encoded", run_in(work_dir, sf_dir)
        )


def run_in(output: Folder, data_dir: str) -> DataFrame:
    """Run all stages and write each result to `output` as Parquet. A resumed run skips completed stages."""
    docs = read_corpus_table(output.spark, data_dir, "documents")
    for name, stage in STAGES:
        with work_folder(output.spark):
            docs = output.write_once(name, partial(stage, output.spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=run_in.__doc__)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder to write the stages under; give the same one to resume",
    )
    options = parser.parse_args()
    run_in(Folder(build_session(), options.output), options.data)
