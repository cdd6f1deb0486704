"""Tests that operators for large or skewed data return exact results and produce scalable query plans."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from leadfunnel import session
from leadfunnel.operators import funnel, joins, journeys, quality, segments, views
from leadfunnel.operators.joins import LookupTable
from leadfunnel.operators.ranking import with_row_numbers, running_total
from leadfunnel.plans import append
from leadfunnel.queries import all_queries
from leadfunnel.queries.journeys import STAGE_TRANSITIONS_SQL
from leadfunnel.queries.segments import TOP_QUARTILE_DEALS_SQL
from leadfunnel.schema import HISTORY, LEAD_CSV_LINES, LEADS
from leadfunnel.sources.csv_files import parse_lines
from leadfunnel.sources.tables import read_history, read_leads, read_table
from tests.comparison import assert_matches_sql, bag, get_reference_sql, collect_tuples
from tests.rows import add_file, day, make_history_entries, frame, lead

QUERIES = all_queries()

# Simulate cluster-scale data by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def as_if_large(settings, monkeypatch):
    settings(LARGE_SCALE_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def many_tasks(spark, monkeypatch) -> int:
    """Set the target to ten rows per task and return a task count above the default parallelism."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    return spark.sparkContext.defaultParallelism + 20


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_row_numbers_are_consecutive_across_partitions_with_skewed_key(
    spark, as_if_large, output
):
    df = (
        spark.range(5000)
        .selectExpr("if(id % 2 = 0, 7, hash(id) % 50) AS key", "id")
        .repartition(5)
    )
    numbered_df = with_row_numbers(
        df, ["key", "id"], "position", work=output, after=2**40
    )
    assert sorted(collect_tuples(numbered_df)) == [
        (2**40 + i, *row) for i, row in enumerate(sorted(collect_tuples(df)), 1)
    ]


def test_running_total_accumulates_across_blocks(spark, as_if_large):
    counts_df = spark.range(-300, 300, 7).selectExpr(
        "id AS value", "abs(id) % 5 AS weight"
    )
    totals = (
        running_total(counts_df, "value", "weight", F.expr("value DIV 40"))
        .orderBy("value")
        .collect()
    )
    assert [row.running_total for row in totals] == list(
        accumulate(row.weight for row in totals)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_join_matches_plain_join(spark, as_if_large, how):
    df = spark.range(9000, numPartitions=8).selectExpr(
        "nullif(string(id % 3 * id), '4') AS key", "id"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr(
        "string(id) AS key", "-id AS payload"
    )
    assert bag(LookupTable(lookup_df, "key").join(df, how)) == bag(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["'busy'", "string(NULL)"])
def test_large_lookup_join_spreads_hot_key_across_partitions(
    spark, as_if_large, hot_key
):
    df = spark.range(8000, numPartitions=8).selectExpr(
        f"if(id % 10 > 0, {hot_key}, string(id)) AS key"
    )
    lookup_df = spark.createDataFrame(
        [("busy", 1), ("10", 2)], "key STRING, payload INT"
    )
    assert max_partition_share(LookupTable(lookup_df, "key").join(df)) < 0.5


def test_hot_key_matches_lookup_with_narrower_key_type(spark, as_if_large):
    df = spark.range(4000, numPartitions=8).selectExpr("7L AS key")
    lookup_df = spark.sql("SELECT 7 AS key")
    assert LookupTable(lookup_df, "key").join(df, "inner").count() == 4000


def test_lookup_size_is_measured_in_bytes_not_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    assert LookupTable(spark.range(100).selectExpr("string(id) AS key"), "key").is_small
    assert not LookupTable(
        spark.range(10).selectExpr("repeat(string(id), 1700) AS key"), "key"
    ).is_small


def test_full_view_spreads_hot_lead_fanout_across_partitions(spark):
    history = frame(
        spark,
        HISTORY,
        make_history_entries(
            *[("L1", 1, 0)] * 1001, *[("L1", 5, 9)] * 3, ("L1", 5, 10)
        ),
    )
    full_df = views.FULL_DATA.over(
        leads=frame(spark, LEADS, [lead("L1"), lead("L2")]), history=history
    )
    assert bag(full_df.select("lead_id", "days_to_close")) == {
        ("L1", 9): 3003,
        ("L1", 10): 1001,
        ("L2", None): 1,
    }
    assert max_partition_share(full_df) < 0.3


@pytest.mark.parametrize("ids_per_block", [1, 4, 1000])
def test_transitions_include_changes_between_stages_with_same_stage_order(
    spark, tmp_path, ids_per_block
):
    rng = random.Random(ids_per_block)
    stages = [(1, "A"), (2, "B"), (2, "C"), (2, "A"), (3, "C")]
    entries = [
        (rng.choice("XXY"), order, rng.randrange(6), name)
        for order, name in rng.choices(stages, k=300)
    ]
    add_file(tmp_path, HISTORY, make_history_entries(*entries))
    transitions_df = journeys.stage_transitions(
        read_history(spark, str(tmp_path)), ids_per_block
    )
    assert_matches_sql(transitions_df, STAGE_TRANSITIONS_SQL, tmp_path)


@pytest.mark.parametrize(
    "name",
    ["time_in_stage", "stage_date_violations", "stage_transitions", "stalled_leads"],
)
@pytest.mark.parametrize(
    "orders",
    [[2] * 50, [*range(-5, 7)] * 60, [*range(-128, 128)] * 3],
    ids=["1", "12", "256"],
)
def test_queries_support_any_stage_order_cardinality(spark, tmp_path, name, orders):
    rng = random.Random(2)
    entries = [
        (f"L{rng.randrange(200)}", n, rng.randrange(90), f"{n}{rng.choice('aaab')}")
        for n in orders
    ]
    add_file(tmp_path, HISTORY, make_history_entries(*entries))
    add_file(tmp_path, LEADS, [lead(f"L{i}") for i in range(200)])
    assert_matches_sql(
        QUERIES[name](spark, str(tmp_path)), get_reference_sql(QUERIES[name]), tmp_path
    )


@pytest.mark.parametrize("stage_numbers", [3, 12, 13])
def test_null_entry_date_counts_as_entered_at_any_stage_order_cardinality(
    spark, stage_numbers
):
    rows = make_history_entries(
        ("A", 1, 9),
        ("A", 2, 0),
        ("A", 3, 4),
        *(("B", n, 0, "Other") for n in range(4, stage_numbers + 1)),
    )
    rows[1]["entry_date"] = None
    history = frame(spark, HISTORY, rows)
    assert collect_tuples(quality.stage_date_violations(history)) == [
        ("A", "Sales Meeting", 3, day(4), day(9))
    ]
    durations_df = (
        journeys.time_in_stage(history).filter("stage_order <= 3").drop("stage")
    )
    assert sorted(collect_tuples(durations_df)) == [
        (1, 1, 1, 0, None),
        (2, 1, 1, 0, None),
        (3, 1, 0, 1, None),
    ]


def test_full_view_uses_at_most_two_joins_and_scans_leads_once(
    spark, sample_dir, plan_of
):
    full_df = QUERIES["vw_full_data"](spark, str(sample_dir))
    full_df.collect()
    plan = plan_of(full_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"\w+Join ", plan)) <= 2
    assert len(re.findall(r"FileScan parquet \[lead_id#\d+,lead_source", plan)) == 1


@pytest.mark.parametrize(
    "values", [[4800], [-(10**11), -5, 0, 3, 10**6, 10**11], range(103)]
)
def test_top_quartile_is_exact_regardless_of_ties(spark, tmp_path, as_if_large, values):
    add_file(
        tmp_path,
        LEADS,
        [lead(f"L{n}", f"S{n % 7}", value=values[n % len(values)]) for n in range(103)],
    )
    top_deals_df = segments.top_quartile_deals(read_leads(spark, str(tmp_path)))
    assert_matches_sql(top_deals_df, TOP_QUARTILE_DEALS_SQL, tmp_path)


@pytest.mark.parametrize(
    "name",
    [
        "clean_leads",
        "load_database",
        "load_history_csv",
        "append_deliveries",
        "assign_history_ids",
        "orphan_history",
        "time_in_stage",
        "stage_date_violations",
        "vw_full_data",
        "merge_lead_export",
        "refresh_monthly_trend",
        "append_stage_history",
        "stream_clean_leads",
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, odd_dir, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, str(odd_dir)), get_reference_sql(QUERIES[name]), odd_dir
    )


def test_cached_input_is_not_unpersisted(spark, odd_dir):
    history = read_history(spark, str(odd_dir)).cache()
    funnel.funnel_reach(history)
    views.FUNNEL.over(history=history)
    assert history.storageLevel.useMemory
    history.unpersist()


def test_report_prunes_columns_and_scans_once(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["source_index"](spark, str(sample_dir)), "formatted")
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<lead_source:string,converted:string>"
    ]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("response_outliers", "GreaterThan(response_hours,720.0)"),
        ("fast_unconverted", "EqualTo(converted,No)"),
        ("vw_full_data", "EqualTo(stage,Deal Closed)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of, name, pushed):
    assert pushed in plan_of(QUERIES[name](spark, str(sample_dir)), "formatted")


@pytest.mark.parametrize(
    "name", ["funnel_by_source", "cohort_funnel", "stalled_leads", "vw_full_data"]
)
def test_lead_level_tables_are_never_broadcast(spark, sample_dir, plan_of, name):
    assert "Broadcast" not in plan_of(QUERIES[name](spark, str(sample_dir)))


def test_csv_parser_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        parse_lines(read_table(spark, str(sample_dir), LEAD_CSV_LINES), LEADS),
        "codegen",
    )
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


@pytest.mark.parametrize("spec", [LEADS, HISTORY], ids=lambda spec: spec.name)
def test_existing_key_check_scales_partitions_with_row_count(
    spark, as_if_large, many_tasks, plan_of, spec
):
    key_col = F.col("id").cast(spec.types[spec.key]).alias(spec.key)
    existing_df = spark.range(10 * many_tasks - 4).select(key_col)
    rows = [
        (0, "a", "loaded"),
        (-1, "a", "orphan"),
        (-1, "b", "loaded"),
        (-1, "c", "loaded"),
    ]
    incoming_df = spark.createDataFrame(
        rows, "id BIGINT, file STRING, outcome STRING"
    ).select(key_col, "file", "outcome")
    flagged_df = append._flag_existing_keys(incoming_df, existing_df, spec.key)
    assert (
        re.findall(r"Exchange hashpartitioning\([^)]*, (\d+)\)", plan_of(flagged_df))
        == [str(many_tasks)] * 2
    )
    assert bag(
        flagged_df.filter("is_taken").selectExpr(f"int({spec.key})", "file")
    ) == {(0, "a"): 1, (-1, "c"): 1}


def test_stage_transitions_scale_partitions_with_row_count(
    spark, tmp_path, many_tasks, plan_of
):
    rng = random.Random(5)
    entries = [
        (rng.choice("XXXYZ"), rng.randint(1, 3), rng.randrange(8))
        for _ in range(10 * many_tasks)
    ]
    add_file(tmp_path, HISTORY, make_history_entries(*entries))
    transitions_df = journeys.stage_transitions(
        read_history(spark, str(tmp_path)), ids_per_block=3
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(lead_id[^)]*, (\d+)\)", plan_of(transitions_df)
    )
    assert set(partition_counts) == {str(many_tasks)}
    assert_matches_sql(transitions_df, STAGE_TRANSITIONS_SQL, tmp_path)


def test_row_numbering_scales_partitions_with_row_count(spark, many_tasks, output):
    num_rows = 10 * many_tasks
    numbered_df = with_row_numbers(
        spark.range(num_rows).selectExpr("-id AS key"), ["key"], "position", work=output
    )
    assert sorted(collect_tuples(numbered_df)) == [
        (i, i - num_rows) for i in range(1, num_rows + 1)
    ]
    assert (
        max(bag(output.read("sorted_for_position").select("_partition")).values()) <= 20
    )
