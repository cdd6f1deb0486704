"""Tests for merges, appends and incremental refreshes across multiple runs, including interrupted ones."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from leadfunnel.operators import joins
from leadfunnel.plans import maintain, nightly
from leadfunnel.schema import EVENTS, HISTORY, LEADS, RAW_LEADS
from tests.comparison import bag, collect_tuples
from tests.faults import stopped_while_writing
from tests.rows import day, make_history_entries, make_event, frame, lead, minute


def make_lead_in_month(month: int, lead_id: str, **overrides) -> dict:
    return lead(lead_id, date_created=date(2024, month, 1), **overrides)


@pytest.fixture
def store(spark, output):
    seed_rows = [
        make_lead_in_month(1, "KEPT"),
        make_lead_in_month(2, "MOVES", value=70),
        make_lead_in_month(3, "WINS"),
        make_lead_in_month(4, "SAME"),
    ]
    maintain.seed_table(
        maintain.get_lead_table(output), lambda: frame(spark, LEADS, seed_rows)
    )
    return output


@pytest.fixture
def export(spark):
    rows = [
        make_lead_in_month(3, "MOVES", value=70),
        make_lead_in_month(3, "WINS", value=30, exported_at=minute(1)),
        make_lead_in_month(3, "WINS", value=999),
        make_lead_in_month(3, "WINS", converted="Y", exported_at=minute(2)),
        make_lead_in_month(4, "SAME", source=" REFERRAL"),
        make_lead_in_month(5, "NEW"),
    ]
    return frame(spark, RAW_LEADS, rows)


def read_stored_leads(store):
    return bag(maintain.get_lead_table(store).read().select(*LEADS.columns))


def collect_monthly_rows(summary_df):
    return sorted(
        collect_tuples(
            summary_df.select(
                "month_num", "total_leads", "monthly_revenue", "refreshed"
            )
        )
    )


def test_merge_raises_if_store_is_not_seeded(export, output):
    with pytest.raises(FileNotFoundError, match="seed it first"):
        maintain.merge_lead_export(export, output)


def test_merge_upserts_latest_valid_row_and_is_idempotent(export, store):
    merged_df = maintain.merge_lead_export(export, store)
    assert sorted(
        collect_tuples(merged_df.select("lead_id", "deal_value", "merge_action"))
    ) == [
        ("KEPT", None, "unchanged"),
        ("MOVES", 70, "updated"),
        ("NEW", None, "inserted"),
        ("SAME", None, "unchanged"),
        ("WINS", 30, "updated"),
    ]
    assert collect_tuples(
        store.child("quarantine").read("sales_leads-1").select("reason")
    ) == [("converted:enum",)]
    rows_after_first_merge = read_stored_leads(store)
    maintain.seed_table(maintain.get_lead_table(store), pytest.fail)
    assert {
        row.merge_action for row in maintain.merge_lead_export(export, store).collect()
    } == {"unchanged"}
    assert read_stored_leads(store) == rows_after_first_merge


def test_merge_writes_and_refresh_reads_only_changed_rows(spark, store):
    maintain.refresh_monthly_trend(store)
    export_df = frame(spark, RAW_LEADS, [make_lead_in_month(3, "WINS", value=30)])
    table = maintain.get_lead_table(store)
    for _ in range(2):
        maintain.merge_lead_export(export_df, store)
    assert [table.folder.read(name).count() for name in table.folder.names()] == [
        4,
        1,
        0,
    ]
    for file in table.read(as_of=0).inputFiles():
        Path(file.removeprefix("file:")).write_text("deliberately unreadable")
    assert (3, 1, 30, True) in collect_monthly_rows(
        maintain.refresh_monthly_trend(store)
    )


def test_merge_handles_out_of_order_exports(spark, store):
    def merge_deal_value(value, minutes):
        row = make_lead_in_month(
            3,
            "WINS",
            value=value,
            exported_at=None if minutes is None else minute(minutes),
        )
        merged_df = maintain.merge_lead_export(frame(spark, RAW_LEADS, [row]), store)
        return tuple(
            merged_df.filter("lead_id = 'WINS'")
            .select("deal_value", "merge_action")
            .first()
        )

    assert merge_deal_value(5, None) == (5, "updated")
    assert merge_deal_value(30, 10) == (30, "updated")
    assert merge_deal_value(None, 5) == (30, "unchanged")
    assert merge_deal_value(30, 20) == (30, "unchanged")
    assert merge_deal_value(40, 15) == (30, "unchanged")


def test_views_and_reports_stay_consistent_across_interrupted_nightly_refresh(
    spark, export, store, namespace
):
    def query_view_totals():
        select_clause = "SELECT count(*), sum(deal_value), count(close_date)"
        return collect_tuples(
            spark.newSession().sql(f"{select_clause} FROM {namespace}.vw_full_data")
        )

    maintain.seed_table(
        maintain.get_history_table(store),
        lambda: frame(spark, HISTORY, make_history_entries(("WINS", 1, 0))),
    )
    nightly.publish_store(store, namespace)
    assert query_view_totals() == [(4, 70, 0)]

    events_df = frame(
        spark,
        EVENTS,
        [
            make_event("WINS", "Deal Closed", 0),
            make_event("STRANGER", "Deal Closed", 0),
        ],
    )
    with stopped_while_writing("lead_stage_history/000000000001-"):
        nightly.nightly_refresh(export, events_df, store, namespace)
    assert query_view_totals() == [(4, 70, 0)]
    report_df = nightly.nightly_refresh(export, events_df, store, namespace)
    assert query_view_totals() == [(5, 100, 1)]
    assert report_df.filter("NOT passed").isEmpty()
    assert store.child("analysis").read("overall_kpis").first().total_revenue == 100
    assert (
        store.child("dashboard")
        .read("extracts")
        .filter("panel = 'kpi' AND measure = 'leads'")
        .first()
        .value
        == 5
    )


def test_nightly_refresh_compacts_table_after_many_changes(
    spark, export, store, namespace, plan_of
):
    maintain.seed_table(
        maintain.get_history_table(store),
        lambda: frame(spark, HISTORY, make_history_entries(("WINS", 1, 0))),
    )
    maintain.refresh_monthly_trend(store)
    nightly.nightly_refresh(export, frame(spark, EVENTS, []), store, namespace)
    assert "Join" not in plan_of(spark.table(f"{namespace}.{LEADS.name}"))
    expected = [(1, 1, 0, False), (3, 2, 100, True), (4, 1, 0, False), (5, 1, 0, True)]
    assert collect_monthly_rows(maintain.refresh_monthly_trend(store)) == expected
    merged_rows = read_stored_leads(store)
    maintain.merge_lead_export(
        frame(spark, RAW_LEADS, [make_lead_in_month(3, "WINS", value=1)]), store
    )
    assert read_stored_leads(store) == merged_rows


def test_read_avoids_shuffling_existing_leads_after_many_inserts(
    spark, store, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    rows = [lead("WINS", value=5), *(lead(f"NEW{n}") for n in range(20))]
    maintain.merge_lead_export(frame(spark, RAW_LEADS, rows), store)
    maintain.merge_lead_export(
        frame(spark, RAW_LEADS, [lead("NEW0", value=1, exported_at=minute(1))]), store
    )
    leads_df = maintain.get_lead_table(store).read()
    assert "SortMergeJoin" not in plan_of(leads_df)
    assert collect_tuples(leads_df.selectExpr("count(*)", "sum(deal_value)")) == [
        (24, 76)
    ]


def test_interrupted_merge_leaves_table_unchanged(export, store):
    rows_before = read_stored_leads(store)
    with stopped_while_writing("1-changes"):
        maintain.merge_lead_export(export, store)
    assert read_stored_leads(store) == rows_before
    assert maintain.merge_lead_export(export, store).count() == 5


def test_refresh_writes_only_affected_months_and_drops_empty_months(export, store):
    assert [
        month[-1]
        for month in collect_monthly_rows(maintain.refresh_monthly_trend(store))
    ] == [False] * 4
    maintain.merge_lead_export(export, store)
    expected = [(1, 1, 0, False), (3, 2, 100, True), (4, 1, 0, False), (5, 1, 0, True)]
    assert collect_monthly_rows(maintain.refresh_monthly_trend(store)) == expected
    assert collect_monthly_rows(maintain.refresh_monthly_trend(store)) == expected
    versions = maintain.get_monthly_table(store).folder
    assert sorted(
        row.month_num for row in versions.read(versions.names()[-1]).collect()
    ) == [2, 3, 5]


def test_refresh_applies_all_pending_merges_after_interruption(spark, export, store):
    maintain.refresh_monthly_trend(store)
    maintain.merge_lead_export(export, store)
    with stopped_while_writing("monthly_trend"):
        maintain.refresh_monthly_trend(store)
    updated_lead = make_lead_in_month(2, "NEW", value=5, exported_at=minute(9))
    maintain.merge_lead_export(frame(spark, RAW_LEADS, [updated_lead]), store)
    expected = [(1, 1, 0, False), (2, 1, 5, True), (3, 2, 100, True), (4, 1, 0, False)]
    assert collect_monthly_rows(maintain.refresh_monthly_trend(store)) == expected


def test_history_append_is_idempotent_and_accepts_orphans_once_lead_exists(
    spark, output
):
    table = maintain.get_history_table(output)
    maintain.seed_table(
        table,
        lambda: frame(
            spark, HISTORY, make_history_entries(("L1", 1, 366), ("L1", 2, 0))
        ),
    )
    event_rows = [
        make_event("L1", "initial contact", minutes) for minutes in (5, 1440, 1441)
    ] + [make_event("L2", "Deal Closed", 0)]
    events_df = frame(spark, EVENTS, event_rows)
    leads_df = frame(spark, LEADS, [lead("L1"), lead("L2")])
    first_lead_df = leads_df.filter("lead_id = 'L1'")

    with stopped_while_writing("1-changes"):
        maintain.append_stage_history(events_df, first_lead_df, output)
    appended_df = maintain.append_stage_history(events_df, first_lead_df, output)
    assert collect_tuples(appended_df) == [(3, "L1", "Initial Contact", 1, day(367))]
    quarantined_df = output.child("quarantine").read("lead_stage_history-1")
    assert collect_tuples(quarantined_df.select("lead_id", "reason")) == [
        ("L2", "lead_id:foreign_key")
    ]

    assert maintain.append_stage_history(events_df, first_lead_df, output).isEmpty()
    assert collect_tuples(
        maintain.append_stage_history(events_df, leads_df, output)
    ) == [(4, "L2", "Deal Closed", 5, day(366))]
    assert table.read().count() == 4
