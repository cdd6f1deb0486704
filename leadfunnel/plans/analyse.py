"""The whole analysis as one job: 21 stored reports and the headline answer to each business question."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.concurrency import run_concurrently, write_together
from leadfunnel.functions.arithmetic import ratio
from leadfunnel.operators import channels, funnel, response, segments, trends
from leadfunnel.operators.totals import (
    CONVERSION_RATE,
    REVENUE_OR_ZERO,
    summarize,
    aggregate_totals,
)
from leadfunnel.schema import DECIMAL_1DP
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import checkpoint_result, work_folder

SUMMARY_REPORTS = (
    channels.overall_kpis,
    channels.source_overview,
    funnel.final_stage_distribution,
    channels.source_performance,
    channels.source_index,
    channels.revenue_per_lead,
    response.conversion_by_bucket,
    response.fast_vs_slow,
    response.response_by_outcome,
    response.response_by_source,
    trends.monthly_trend,
    trends.quarterly_trend,
    trends.month_over_month,
    trends.source_mix_by_month,
    segments.source_speed_segments,
    segments.fast_unconverted,
    channels.source_efficiency,
)


def run_analysis(
    leads: DataFrame,
    history: DataFrame,
    output: Folder,
    summary: DataFrame | None = None,
    reach: DataFrame | None = None,
) -> DataFrame:
    """Store every report under its name, in place of earlier results, and return the stored `headlines`.

    Seventeen of the reports are rolled up from a single summary of the leads, and two from one funnel count.
    A caller that has stored those, from `summarize` and `count_reach`, passes them as `summary` and `reach`.
    """

    def report_on_summary() -> DataFrame:
        stored = summary or checkpoint_result(summarize(leads))
        write_together(
            output,
            {report.__name__: partial(report, stored) for report in SUMMARY_REPORTS},
        )
        return stored

    def report_on_funnel() -> DataFrame:
        stored = output.write("funnel_reach", funnel.funnel_reach(history, reach))
        return output.write("funnel_dropoff", funnel.dropoff_report(reach or stored))

    with work_folder(output.spark):
        lead_totals, dropoff, *_ = run_concurrently(
            output.spark,
            report_on_summary,
            report_on_funnel,
            lambda: output.write(
                "funnel_by_source", funnel.funnel_by_source(leads, history)
            ),
            lambda: output.write(
                "top_quartile_deals", segments.top_quartile_deals(leads)
            ),
        )
        return output.write("headlines", headlines(lead_totals, dropoff))


def headlines(leads: DataFrame, dropoff: DataFrame) -> DataFrame:
    """The winning label and value of each finding, from the leads or their summary and the drop-off report.

    Values compete as they are reported, to one place, and a tie goes to the smallest label.
    """
    sources = aggregate_totals(leads, "lead_source")
    contests = [
        _build_finding_candidates(
            sources, "lead_source", CONVERSION_RATE, "best_source", "worst_source"
        ),
        _build_finding_candidates(
            sources, "lead_source", ratio(REVENUE_OR_ZERO, "n_leads"), "richest_source"
        ),
        _build_finding_candidates(
            aggregate_totals(leads, "response_bucket"),
            "response_bucket",
            CONVERSION_RATE,
            "best_bucket",
            "worst_bucket",
        ),
        _build_finding_candidates(
            aggregate_totals(leads, "month"),
            "month",
            "n_leads",
            "peak_month",
            "quiet_month",
        ),
        _build_finding_candidates(
            dropoff, "stage", "drop_off_rate_pct", "leakiest_stage"
        ),
    ]
    return (
        reduce(DataFrame.unionByName, contests)
        .dropna()
        .groupBy("finding")
        .agg(F.expr("min(struct(direction * value, label, value)) AS winner"))
        .select("finding", "winner.label", "winner.value")
    )


def _build_finding_candidates(
    groups: DataFrame, label: str, value: str, highest: str, lowest: str | None = None
) -> DataFrame:
    """Enter every group for the finding won by the highest value, and for the one won by the lowest."""
    findings = f"2, '{highest}', -1, '{lowest}', 1" if lowest else f"1, '{highest}', -1"
    return groups.selectExpr(
        f"{label} AS label",
        f"CAST({value} AS {DECIMAL_1DP.simpleString()}) AS value",
        f"stack({findings}) AS (finding, direction)",
    )
