"""Tests for reports on nine sample leads, using hand-calculated expected values and row order."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from leadfunnel.functions.labels import bucket_labels
from leadfunnel.operators import (
    channels,
    cleaning,
    funnel,
    quality,
    response,
    segments,
    trends,
    views,
)
from leadfunnel.operators.history import build_stage_history
from leadfunnel.operators.totals import summarize
from leadfunnel.schema import EVENTS, HISTORY, LEADS, RESPONSE_BUCKETS, STAGES
from tests.comparison import collect_tuples
from tests.rows import make_history_entries, frame, lead

# Fields: lead ID, source, month, response hours, bucket index, final stage order, deal value.
SAMPLE_LEADS = [
    ("L1", "Referral", 1, "0.5", 0, 5, 9000),
    ("L2", "Referral", 1, "1.0", 0, 2, None),
    ("L3", "Website Form", 2, "1.1", 1, 5, 9000),
    ("L4", "Website Form", 2, "4.0", 1, 5, None),
    ("L5", "Email Marketing", 4, "24.0", 2, 5, 2001),
    ("L6", "Email Marketing", 4, "24.1", 3, 4, 501),
    ("L7", "Paid Ads", 4, "720.0", 3, 3, None),
    ("L8", "Paid Ads", 10, "720.1", 3, 1, None),
    ("L9", "Social Media", 12, None, None, 1, None),
]


@pytest.fixture(scope="module")
def leads(spark):
    rows = [
        lead(
            lead_id,
            source,
            hours,
            value,
            date_created=date(2024, month, 5),
            response_bucket=None if bucket is None else RESPONSE_BUCKETS[bucket],
            sales_stage=STAGES[stage - 1],
            converted="Yes" if stage == 5 else "No",
        )
        for lead_id, source, month, hours, bucket, stage, value in SAMPLE_LEADS
    ]
    return frame(spark, LEADS, rows)


@pytest.fixture(scope="module")
def history(spark):
    entries = [
        (row[0], order, 2 * order)
        for row in SAMPLE_LEADS[:8]
        for order in range(1, row[5] + 1)
    ]
    return frame(spark, HISTORY, make_history_entries(*entries))


def column(df, name):
    return [row[name] for row in df.collect()]


def test_overall_kpi_averages_round_half_up(leads):
    assert collect_tuples(channels.overall_kpis(leads)) == [
        (9, 4, D("44.4"), 20502, 5126, D("186.9"))
    ]


def test_average_deal_value_uses_converted_leads_and_revenue_uses_all_leads(leads):
    assert collect_tuples(channels.source_performance(leads)) == [
        ("Website Form", 2, 2, 100, 9000, 9000, D("2.6"), D("43.9")),
        ("Email Marketing", 2, 1, 50, 2001, 2502, D("24.1"), D("12.2")),
        ("Referral", 2, 1, 50, 9000, 9000, D("0.8"), D("43.9")),
        ("Paid Ads", 2, 0, 0, None, None, D("720.1"), None),
        ("Social Media", 1, 0, 0, None, None, None, None),
    ]


def test_performance_index_is_null_without_conversions(leads):
    assert (
        column(
            channels.source_index(leads.filter("converted = 'No'")), "performance_index"
        )
        == [None] * 4
    )


def test_one_hour_response_is_fast_and_null_response_is_slow(leads):
    assert collect_tuples(response.fast_vs_slow(leads)) == [
        ("After 1 Hour", 7, 3, D("42.9")),
        ("Within 1 Hour", 2, 1, 50),
    ]


@pytest.mark.parametrize(
    ("report", "name", "in_order"),
    [
        (channels.source_overview, "conversion_rate_pct", [100, 50, 50, 0, 0]),
        (channels.source_index, "performance_index", [225, 113, 113, 0, 0]),
        (channels.revenue_per_lead, "revenue_per_lead", [4500, 4500, 1251, None, None]),
        (channels.source_efficiency, "revenue_per_lead", [4500, 4500, 1251, 0, 0]),
        (response.conversion_by_bucket, "conversion_rate_pct", [100, 100, 50, 0, 0]),
        (response.response_by_source, "responded_within_1hr", [None, 2, 0, 0, 0]),
        (funnel.final_stage_distribution, "final_stage", list(STAGES)),
        (trends.monthly_trend, "monthly_revenue", [9000, 9000, 2502, 0, 0]),
        (trends.quarterly_trend, "quarter", ["Q1", "Q2", "Q4"]),
        (trends.month_over_month, "mom_growth_pct", [None, 0, 50, D("-66.7"), 0]),
        (trends.source_mix_by_month, "leads", [2, 2, 2, 1, 1, 1]),
        (segments.source_speed_segments, "conversion_rate_pct", [100, 50, 50, 0, 0]),
        (segments.fast_unconverted, "furthest_stage", ["Qualified Lead"]),
        (quality.response_outliers, "lead_id", ["L8"]),
    ],
)
def test_report_values_in_row_order(leads, report, name, in_order):
    assert column(report(leads), name) == in_order


def test_unknown_final_stages_sort_first(spark):
    stages = ["Deal Closed", "On Hold", "Initial Contact"]
    leads = frame(
        spark, LEADS, [lead(stage[:5], sales_stage=stage) for stage in stages]
    )
    assert column(funnel.final_stage_distribution(leads), "final_stage") == [
        *stages[1:],
        "Deal Closed",
    ]


def test_distinct_values_sort_by_code_point_with_nulls_first(leads):
    buckets = column(
        quality.distinct_values(leads, "response_bucket"), "response_bucket"
    )
    assert buckets == [None, *sorted(RESPONSE_BUCKETS)]


def test_coverage_is_null_for_outcome_without_deal_values(leads):
    coverage_df = quality.deal_value_coverage(leads.filter("lead_id != 'L6'"))
    assert sorted(collect_tuples(coverage_df)) == [("No", 4, None), ("Yes", 4, 3)]


def test_top_quartile_breaks_ties_by_highest_lead_id(leads):
    assert collect_tuples(segments.top_quartile_deals(leads)) == [
        ("Website Form", 1, 9000, 9000)
    ]
    assert segments.top_quartile_deals(leads.filter("lead_id != 'L6'")).isEmpty()


def test_first_stage_dropoff_rate_is_null_in_report_and_zero_in_view(history):
    later_stage_rates = [D("12.5"), D("14.3"), D("16.7"), 20]
    assert column(funnel.funnel_reach(history), "leads_reached") == [8, 7, 6, 5, 4]
    assert column(funnel.funnel_dropoff(history), "drop_off_rate_pct") == [
        None,
        *later_stage_rates,
    ]
    assert column(views.DROPOFF.over(history=history), "drop_off_rate_pct") == [
        0,
        *later_stage_rates,
    ]


def test_lead_without_history_is_in_full_view_but_not_in_funnel(leads, history):
    assert column(funnel.funnel_by_source(leads, history), "deal_closed") == [
        2,
        1,
        1,
        0,
    ]
    full_df = views.FULL_DATA.over(leads=leads, history=history).orderBy("lead_id")
    assert column(full_df, "days_to_close") == [
        8,
        None,
        8,
        8,
        8,
        None,
        None,
        None,
        None,
    ]


def test_history_rebuilt_from_final_stages_gives_cumulative_funnel_counts(spark):
    final_stage_counts = dict(zip(STAGES, [118, 90, 71, 45, 176]))
    rows = [
        lead(f"{stage[0]}{n}", sales_stage=stage)
        for stage, count in final_stage_counts.items()
        for n in range(count)
    ]
    history = build_stage_history(frame(spark, LEADS, rows), frame(spark, EVENTS, []))
    assert [row[1:] for row in collect_tuples(funnel.funnel_dropoff(history))] == [
        (500, 0, None),
        (382, 118, D("23.6")),
        (292, 90, D("23.6")),
        (221, 71, D("24.3")),
        (176, 45, D("20.4")),
    ]


def test_confidence_interval_is_inconclusive_for_small_sample(spark):
    outcomes = [("Large", 70, 100), ("Poor", 20, 100), ("Small", 3, 4)]
    rows = [
        lead("L", source, value=1 if n < won else None)
        for source, won, total in outcomes
        for n in range(total)
    ]
    assert collect_tuples(
        channels.source_rate_intervals(frame(spark, LEADS, rows))
    ) == [
        ("Large", 100, 70, D("60.4"), D("78.1"), "above"),
        ("Small", 4, 75, D("30.1"), D("95.4"), "unclear"),
        ("Poor", 100, 20, D("13.3"), D("28.9"), "below"),
    ]


def test_rate_breakdown_separates_mix_effect_from_performance_effect(spark):
    # Fields: month, source, won leads, total leads. Across all months, Good converts at 75% and Poor at 25%.
    groups = [
        (1, "Good", 6, 8),
        (2, "Poor", 2, 8),
        (3, "Good", 4, 4),
        (3, "Poor", 2, 4),
    ]
    groups += [(4, "Good", 2, 4), (4, "Poor", 0, 4)]
    rows = [
        lead(
            "L",
            source,
            value=1 if n < won else None,
            date_created=date(2024, month, 1),
            response_bucket=None,
        )
        for month, source, won, total in groups
        for n in range(total)
    ]
    breakdown_df = trends.monthly_rate_breakdown(frame(spark, LEADS, rows))
    assert column(breakdown_df, "mix_effect_pts") == pytest.approx([25, -25, 0, 0])
    assert column(breakdown_df, "performance_effect_pts") == pytest.approx(
        [0, 0, 25, -25]
    )


def test_custom_fast_response_threshold_changes_metrics_and_labels(leads, history):
    assert collect_tuples(response.fast_vs_slow(leads, 4)) == [
        ("After 4 Hours", 5, 1, 20),
        ("Within 4 Hours", 4, 3, 75),
    ]
    referrals = (
        response.response_by_source(leads, 0.5)
        .filter("lead_source = 'Referral'")
        .first()
    )
    assert (
        referrals.lead_source,
        referrals.responded_within_0_5hr,
        referrals.pct_within_0_5hr,
    ) == ("Referral", 1, 50)
    web_form_df = segments.source_speed_segments(leads, 1.1).filter(
        "lead_source = 'Website Form'"
    )
    assert [row[1:3] for row in collect_tuples(web_form_df)] == [
        ("Fast (≤1.1hr)", 1),
        ("Slow (>1.1hr)", 1),
    ]
    assert column(segments.fast_unconverted(leads, 720), "lead_source") == [
        "Email Marketing",
        "Paid Ads",
        "Referral",
    ]
    assert ("Email Marketing", 1, 1, 1, 2001) in collect_tuples(
        response.sla_uplift_estimate(leads, 24)
    )
    closed_df = funnel.dropoff_by_segment(leads, history, D("24.0")).filter(
        "stage_order = 5 AND leads_reached > 0"
    )
    assert column(closed_df, "response_speed") == ["Fast (≤24hr)"] * 3


def test_outlier_column_name_includes_threshold(leads):
    assert sorted(
        column(quality.response_outliers(leads, 48), "over_2_days_response")
    ) == [720, D("720.1")]
    assert sorted(
        column(quality.response_outliers(leads, 24.1), "over_24_1_hours_response")
    ) == [720, D("720.1")]


def test_bucket_labels_are_derived_from_boundaries(leads):
    assert bucket_labels() == list(RESPONSE_BUCKETS)
    buckets = column(
        cleaning.add_response_bucket(leads, (0.5, 24)).orderBy("lead_id"),
        "response_bucket",
    )
    assert buckets == ["0–0.5 hrs", *["0.5–24 hrs"] * 4, *["24+ hrs"] * 3, None]


def test_response_hours_imputation_supports_custom_grouping_column(leads):
    imputed_df = cleaning.impute_response_hours(leads, by="sales_stage").filter(
        "lead_id = 'L9'"
    )
    assert column(imputed_df, "response_hours") == [D("720.1")]


def test_funnel_supports_custom_stages(leads, history):
    assert column(
        funnel.final_stage_distribution(leads, STAGES[::-1]), "final_stage"
    ) == list(STAGES[::-1])
    renamed_df = history.replace(
        {STAGES[2]: "Buyer's demo (live)", STAGES[4]: "Converted"}, subset="stage"
    )
    top_row = funnel.funnel_by_source(
        leads, renamed_df, ["Buyer's demo (live)", "Converted"]
    ).first()
    assert top_row.asDict() == {
        "lead_source": "Website Form",
        "buyer_s_demo_live": 2,
        "converted": 2,
        "total_leads": 2,
    }


def test_rejects_thresholds_and_stages_that_would_mislabel_a_report(leads, history):
    with pytest.raises(ValueError, match="pass the lead table"):
        response.fast_vs_slow(summarize(leads), 4)
    with pytest.raises(ValueError, match="not a number of hours"):
        response.fast_vs_slow(leads, -1)
    with pytest.raises(ValueError, match="rising"):
        cleaning.add_response_bucket(leads, (4, 1))
    with pytest.raises(ValueError, match="column of its own"):
        funnel.funnel_by_source(leads, history, ["Demo", "demo"])
