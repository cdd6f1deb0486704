from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from leadfunnel.llm import label_propagation
from leadfunnel.llm.sharding import assign_shards
from tests.comparison import bag, written_plans
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df


def assert_balanced_and_gapless(assignments: list, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    sorted_slots = [sorted(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(map(len, sorted_slots)) == len(assignments)
    assert max(map(len, sorted_slots)) - min(map(len, sorted_slots)) <= 1
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in sorted_slots
    )


def test_colocates_duplicates_without_python_udfs_regardless_of_partitioning(spark):
    texts = [f"text {n}" for n in range(400)] + [
        f"copied {n}" for n in range(30) for _ in range(2 + n % 5)
    ]
    random.Random(1).shuffle(texts)
    docs_df = create_documents_df(spark, enumerate(texts))
    with written_plans() as plans:
        result_df = assign_shards(docs_df, 7)
    assert not re.search(
        "Python|Pandas|InArrow|CartesianProduct|NestedLoopJoin", "".join(plans)
    )
    assignments = result_df.collect()
    assert_balanced_and_gapless(assignments, 7)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts)
    )
    assert bag(assign_shards(docs_df.repartition(5), 7)) == bag(result_df)


def test_edge_cases_are_assigned_slots_and_oversized_group_fills_a_shard(
    spark, monkeypatch
):
    monkeypatch.setattr(label_propagation, "_NODES_PER_LANE", 8)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (5000, "é" * 3_000_000),
        *((n, str(n) if n % 3 else "hot") for n in range(900)),
    ]
    assignments = assign_shards(create_documents_df(spark, rows), 40).collect()
    assert_balanced_and_gapless(assignments, 40)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded_rows
    )
    hot_key_count_by_shard = Counter(
        row.shard for row in assignments if row.text_crc32 == zlib.crc32(b"hot")
    )
    assert max(hot_key_count_by_shard.values()) >= len(rows) // 40 - 2


def test_colocates_communities_when_all_shards_are_at_capacity(spark):
    rng = random.Random(2)
    members_by_community = defaultdict(list)
    for i, doc_id in enumerate(rng.sample(range(240), 240)):
        members_by_community[i % 12].append(doc_id)
    edges = [
        (a, b)
        for community in members_by_community.values()
        for a in community
        for b in rng.sample(community, 5)
    ]
    edges_df = spark.createDataFrame([*edges, (None, 1), (1, 999)], "a long, b long")
    assignments = assign_shards(
        create_documents_df(spark, [(n, str(n)) for n in range(240)]), 4, edges_df
    ).collect()
    assert_balanced_and_gapless(assignments, 4)
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    assert (
        sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges)
        < sum(a % 4 != b % 4 for a, b in edges) / 2
    )


def test_colocates_duplicates_with_thousands_of_shards(spark):
    docs_df = spark.range(100_003).selectExpr(
        "id AS doc_id", "string(if(id < 9000, id % 3000, id)) AS text"
    )
    assignments = assign_shards(docs_df, 5000).collect()
    assert sorted(row.doc_id for row in assignments) == list(range(100_003))
    assert_balanced_and_gapless(assignments, 5000)
    assert (
        len(
            {(row.doc_id % 3000, row.shard) for row in assignments if row.doc_id < 9000}
        )
        == 3000
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_handles_fewer_rows_than_shards(spark, n_rows):
    assignments = assign_shards(
        create_documents_df(spark, [(1, "same")] * n_rows), 40
    ).collect()
    assert len(assignments) == n_rows
    assert_balanced_and_gapless(assignments, 40)
