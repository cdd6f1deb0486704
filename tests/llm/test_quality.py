from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadfunnel.llm.quality import fit_quality_model, select_trusted_documents
from leadfunnel.llm.tables import read_corpus_table
from tests.comparison import bag, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", "<|>", " ", " ", "\n", "\r\n", "\u00a0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(300)))) for n in range(200)
    ]
    half_repeated = " ".join(["x"] * 25 + [f"w{n}" for n in range(25)])
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (500, generate_text(rng, 500_000)),
        (501, half_repeated),
        (502, f"x {half_repeated}"),
    ]
    docs_df = create_documents_df(spark, rows)
    scored_df = fit_quality_model(docs_df, docs_df).judge(docs_df)
    assert bag(scored_df.drop("kept", "score")) == Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    )
    assert scored_df.filter("kept = base_failed").isEmpty()


def test_rejects_low_quality_text_of_any_length_and_keeps_unseen_clean_text(spark):
    rng = random.Random(2)
    clean_rows = [(n, generate_text(rng, rng.choice([60, 900]))) for n in range(200)]
    # Synthetic text, deliberately corrupted for this test.
    low_quality_rows = [
        (
            1000 + n,
            generate_text(rng, rng.choice([60, 900])).upper().replace(" ", "!! "),
        )
        for n in range(30)
    ]
    duplicate_rows = [(2000 + n, clean_rows[-1][1]) for n in range(20)]
    docs_df = create_documents_df(spark, clean_rows + low_quality_rows + duplicate_rows)
    filtered_df = fit_quality_model(
        create_documents_df(spark, clean_rows[:80]), docs_df
    ).keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert bag(filtered_df.select("doc_id", "text")) == Counter(
        clean_rows + duplicate_rows
    )


@pytest.mark.parametrize(
    ("n_edits", "copies_are_trusted"), [(0, False), (2, False), (2, True)]
)
def test_predictions_are_unchanged_when_a_third_of_the_corpus_is_duplicates(
    spark, n_edits, copies_are_trusted
):
    rng = random.Random(5)
    clean_rows = [(n, generate_text(rng, 120)) for n in range(1800)]
    # Synthetic text, deliberately corrupted for this test.
    low_quality_rows = [(2000 + n, generate_text(rng, 120).upper()) for n in range(200)]
    duplicate_rows = [
        (3000 + n, apply_random_edits(rng, clean_rows[-1][1], n_edits))
        for n in range(1000)
    ]
    docs_df = create_documents_df(spark, clean_rows + low_quality_rows + duplicate_rows)
    trusted_rows = clean_rows[:900] + duplicate_rows * 3 * copies_are_trusted
    filtered_df = fit_quality_model(
        create_documents_df(spark, trusted_rows), docs_df
    ).keep_good(docs_df)
    assert {
        doc_id for (doc_id,) in collect_tuples(filtered_df.select("doc_id"))
    } == dict(clean_rows + duplicate_rows).keys()


def test_predicts_held_out_labels(spark, large_sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, str(large_sample_dir), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        select_trusted_documents(docs_df, labels_df.filter("doc_id % 2 = 0")), docs_df
    )
    held_out_df = (
        model.judge(docs_df)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    pass_rate_by_label = dict(
        collect_tuples(
            held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rate_by_label[1] > 0.995
    assert pass_rate_by_label[0] < 0.03


def test_model_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    docs_df = create_documents_df(
        spark, [(n, generate_text(rng, 200) + " #" * n) for n in range(60)]
    )
    model, repartitioned_model = (
        fit_quality_model(df.filter("doc_id < 20"), df)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert model.log_ratios.any() and np.array_equal(
        model.log_ratios, repartitioned_model.log_ratios
    )


def test_selects_high_quality_non_toxic_documents_without_duplicates(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (None, 1, 0),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    docs_df = create_documents_df(
        spark, [(doc_id, "text") for doc_id in [1, 2, 3, 4, 5, 6, None]]
    )
    assert sorted(collect_tuples(select_trusted_documents(docs_df, labels_df))) == [
        (1, "text"),
        (2, "text"),
    ]


def test_applies_only_base_rules_without_trusted_documents(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_text(random.Random(4), 80)), (2, "short")]
    )
    empty_df = create_documents_df(spark, [])
    model = fit_quality_model(empty_df, docs_df)
    assert sorted(
        collect_tuples(model.judge(docs_df).select("doc_id", "kept", "score"))
    ) == [(1, True, 0), (2, False, 0)]
    assert fit_quality_model(empty_df, empty_df).judge(empty_df).collect() == []
