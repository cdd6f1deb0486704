from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import collect_tuples
from tests.faults import stopped_while_writing
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)


def write_tables(spark, data_dir, doc_rows, benchmark_rows, trusted_ids) -> None:
    docs_df = create_documents_df(spark, doc_rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    labels_df = spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id in trusted_ids],
        "doc_id long, quality int, toxic int",
    )
    for name, df in {
        "documents": docs_df,
        "labels": labels_df,
        "benchmark": create_documents_df(spark, benchmark_rows, "item_id"),
    }.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))


def test_each_stage_removes_expected_rows_and_interrupted_run_resumes(
    spark, tmp_path, output
):
    rng = random.Random(1)
    clean_texts = {
        n: f"{generate_text(rng, 150)}\n{generate_text(rng, 150)}" for n in range(80)
    }
    item = generate_text(rng, 30)
    unique_line = generate_text(rng, 90)
    # Synthetic text, deliberately corrupted for this test.
    low_quality_texts = {
        100 + n: generate_text(rng, 300).replace(" ", "### ") for n in range(10)
    }
    injected_texts = {
        200: clean_texts[1],
        201: f"{unique_line}\n{clean_texts[2].splitlines()[1]}",
        202: apply_random_edits(rng, clean_texts[3], 2),
        203: f"{generate_text(rng, 60)} {apply_random_edits(rng, item, 2)}",
    }
    rows = [
        *clean_texts.items(),
        *low_quality_texts.items(),
        *injected_texts.items(),
        (4, clean_texts[4]),
        *EDGE_CASE_DOCUMENTS,
    ]
    write_tables(spark, tmp_path, rows, [(1, item)], range(40))

    with stopped_while_writing("output/decontamination"):
        corpus_pipeline.run_in(output, str(tmp_path))
    files_before_resume = set(tmp_path.glob("output/near_duplicates/*"))
    encoded_df = corpus_pipeline.run_in(output, str(tmp_path))
    assert files_before_resume == set(tmp_path.glob("output/near_duplicates/*"))

    extra_ids_by_stage = [
        [4, 200, 201, 202, 203],
        [4, 201, 202, 203],
        [201, 203],
        [201],
    ]
    for (stage_name, _), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        stage_df = output.read(stage_name)
        assert (
            stage_df.schema
            == spark.read.parquet(str(tmp_path / "documents.parquet")).schema
        )
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(
            [*clean_texts, *extra_ids]
        )
        assert stage_df.filter("n_chars <> length(text)").isEmpty()
    expected_digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in (clean_texts | {201: unique_line}).items()
    }
    assert (
        dict(collect_tuples(encoded_df.select("doc_id", "decoded_sha256")))
        == expected_digests
    )
    assert encoded_df.filter("size(ids) = n_tokens AND n_tokens > 0").count() == len(
        expected_digests
    )


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [0, 15, 14, 15, 15])),
)
def test_every_stage_handles_edge_case_documents(spark, tmp_path, stage, rows_left):
    write_tables(spark, tmp_path, [], [(1, "a b c d e f g h i")], [907])
    assert (
        len(
            stage(
                spark, create_documents_df(spark, EDGE_CASE_DOCUMENTS), str(tmp_path)
            ).collect()
        )
        == rows_left
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
