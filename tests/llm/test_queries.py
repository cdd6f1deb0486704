"""Tests for the queries on the sample tables and for helpers shared by several operators."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from leadfunnel.llm import queries
from leadfunnel.llm.components import connected_components
from leadfunnel.llm.groups import with_group_totals
from leadfunnel.llm.tables import read_corpus_table
from tests.comparison import assert_matches_sql, run_sql, collect_tuples


def test_jaccard_join_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.jaccard_join(spark, str(sample_dir)),
        queries.JACCARD_JOIN_SQL,
        sample_dir,
    )


def test_near_duplicate_chain_forms_one_component_and_counts_only_direct_links(
    spark, tmp_path
):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 102))
        for start in (0, 0, 4, 8, 500)
    ]
    docs_df = spark.createDataFrame(
        list(enumerate([*texts, None])), "doc_id long, text string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.jaccard_join(spark, str(tmp_path)).select(
        "doc_id", "component_size", "n_links"
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 4, 2),
        (1, 4, 2),
        (2, 4, 3),
        (3, 4, 1),
        (4, 1, 0),
        (5, 1, 0),
    ]


def test_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, large_sample_dir
):
    reference_sql = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    contaminated_df = queries.decontamination(spark, str(large_sample_dir)).filter(
        "contaminated"
    )
    assert {row.doc_id for row in contaminated_df.collect()} == set(
        run_sql(reference_sql, large_sample_dir)["doc_id"].to_pylist()
    )


def test_identical_texts_share_a_shard(spark, sample_dir):
    docs_df = read_corpus_table(spark, str(sample_dir), "documents")
    sharded_df = queries.sharding(spark, str(sample_dir)).join(docs_df, "doc_id")
    assert (
        sharded_df.select("text", "shard").distinct().count()
        == docs_df.select("text").distinct().count()
    )


@pytest.mark.parametrize(
    "query", [queries.token_counts, queries.byte_pair_round_trip, queries.secret_scan]
)
def test_invalid_utf8_bytes_are_treated_as_replacement_characters(
    spark, tmp_path, query
):
    # Synthetic text, deliberately corrupted for this test.
    values_sql = "VALUES (1L, concat('token ', string(X'FF'), ' x')), (2L, 'token \ufffd x') AS t(doc_id, text)"
    spark.sql(f"SELECT * FROM {values_sql}").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    invalid_utf8_row, replacement_char_row = collect_tuples(
        query(spark, str(tmp_path)).drop("doc_id")
    )
    assert invalid_utf8_row == replacement_char_row


def test_group_totals_spread_skewed_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, id DIV 30, -1) AS key", "id"
    )
    totals_df = with_group_totals(
        skewed_df, "key", "id", n=F.count("*"), least=F.min("id")
    )
    result = collect_tuples(
        totals_df.select("key", "n", "least", F.spark_partition_id())
    )
    assert {row[:3] for row in result} == {
        (-1, 6000, 1),
        *((key, 10, 30 * key) for key in range(300)),
    }
    assert max(Counter(row[3] for row in result).values()) < 4000


def test_connected_components_maps_long_path_and_hub_to_minimum_node_id(spark, output):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), output
    )
    assert dict(collect_tuples(roots_df)) == dict.fromkeys(
        range(1, 100), 0
    ) | dict.fromkeys([*range(1001, 2000), 5000], 1000)
