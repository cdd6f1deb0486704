"""Tests that reports built from the history summary match those from the full history, with no extra shuffle."""

from __future__ import annotations

import random
import re

import pytest

from leadfunnel.operators import funnel, quality
from leadfunnel.operators.outline import build_history_summary
from leadfunnel.operators.stage_numbers import stage_spans
from leadfunnel.operators.totals import summarize
from leadfunnel.plans import maintain, nightly
from leadfunnel.plans.analyse import headlines
from leadfunnel.plans.publish import dashboard_panels
from leadfunnel.schema import HISTORY, LEADS
from leadfunnel.sources.catalog import create_namespace
from leadfunnel.sources.scratch import checkpoint_result, work_folder
from leadfunnel.sources.tables import read_events, read_raw_leads
from tests.comparison import bag, written_plans
from tests.rows import make_history_entries, frame, lead


@pytest.fixture
def history(spark):
    rng = random.Random(4)
    stage_entries = [
        (f"L{rng.randrange(40)}", rng.randint(1, 5), rng.randrange(9))
        for _ in range(300)
    ]
    nonstandard_stages = [
        (6, "Handover"),
        (6, "Onboarding"),
        (2, "Deal Closed"),
        (1, "initial contact"),
        (3, None),
    ]
    stage_entries += [
        (f"L{rng.randrange(50)}", order, rng.randrange(9), name)
        for order, name in nonstandard_stages * 20
    ]
    rows = make_history_entries(*stage_entries, (None, 1, 5), (None, 2, 3))
    for row in rows[::9]:
        row["entry_date"] = None
    return frame(spark, HISTORY, rows)


@pytest.fixture
def outline(history, output, namespace):
    create_namespace(output, namespace)
    return build_history_summary(history, output, namespace)


def test_reports_and_checks_from_history_summary_match_full_history(
    spark, history, outline
):
    leads_df = frame(spark, LEADS, [lead(f"L{n % 35}", f"S{n % 3}") for n in range(38)])
    assert bag(funnel.funnel_reach(outline)) == bag(funnel.funnel_reach(history))
    assert bag(funnel.funnel_by_source(leads_df, outline)) == bag(
        funnel.funnel_by_source(leads_df, history)
    )
    assert bag(dashboard_panels(leads_df, outline)) == bag(
        dashboard_panels(leads_df, history)
    )
    orphans = bag(quality.orphan_history(history, leads_df))
    violations = bag(quality.stage_date_violations(history))
    assert (
        orphans and bag(quality.orphan_history(history, leads_df, outline)) == orphans
    )
    assert (
        violations
        and bag(quality.stage_date_violations(history, outline)) == violations
    )


def test_history_summary_groups_by_lead_without_shuffle_and_leaves_no_catalog_table(
    spark, outline, namespace, plan_of
):
    for report in (funnel.count_reach, funnel.first_entries, stage_spans):
        assert "hashpartitioning(lead_id" not in plan_of(report(outline))
    assert spark.sql(f"SHOW TABLES IN {namespace}").filter("NOT isTemporary").isEmpty()


@pytest.mark.parametrize(
    "kept", ["true", "NOT stage_order <=> 2", "stage_order > 3", "false"]
)
def test_reports_and_checks_from_precomputed_aggregates_match_direct_results(
    spark, history, kept
):
    null_date_rows = [
        row | {"entry_date": None}
        for row in make_history_entries(("L1", 4, 0, "Offer"), ("L1", None, 0, "Call"))
    ]
    history = history.union(frame(spark, HISTORY, null_date_rows)).filter(kept)
    edge_case_leads = [
        lead("L1", value=7),
        lead("L1", hours=0.3),
        lead(None, None, hours=None, date_created=None),
    ]
    leads_df = frame(spark, LEADS, [] if kept == "false" else edge_case_leads)
    summary_df = checkpoint_result(summarize(leads_df))
    reach_df = checkpoint_result(funnel.count_reach(history))
    assert bag(dashboard_panels(summary_df, history, reach_df)) == bag(
        dashboard_panels(leads_df, history)
    )
    for report in (
        funnel.funnel_reach,
        quality.funnel_monotonicity,
        quality.stage_date_violations,
    ):
        assert bag(report(history, reach=reach_df)) == bag(report(history))


def test_nightly_refresh_computes_lead_and_funnel_aggregates_once(
    spark, odd_dir, output, namespace
):
    maintain.seed_store(output, str(odd_dir))
    raw_leads_df = read_raw_leads(spark, str(odd_dir))
    events_df = read_events(spark, str(odd_dir))
    with written_plans() as plans:
        nightly.nightly_refresh(raw_leads_df, events_df, output, namespace)
    assert (
        sum(
            bool(re.search(r"partial_sum\(cast\(\(converted#\d+ = Yes", plan))
            for plan in plans
        )
        == 1
    )
    assert sum("partial_bit_or" in plan and "panel" not in plan for plan in plans) == 1

    leads_df, history_df = maintain.read_tables(output)
    panels_df = dashboard_panels(leads_df, history_df)
    analysis_folder = output.child("analysis")
    assert bag(
        output.child("dashboard").read("extracts").select(panels_df.columns)
    ) == bag(panels_df)
    assert bag(analysis_folder.read("headlines")) == bag(
        headlines(leads_df, funnel.funnel_dropoff(history_df))
    )
    assert (
        sum(row.total_leads for row in maintain.refresh_monthly_trend(output).collect())
        == leads_df.count()
    )
