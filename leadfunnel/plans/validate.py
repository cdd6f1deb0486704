"""Run the data quality checks on the lead and history tables as one job.

Output folder layout:

    report              the number of findings and pass/fail status of each check
    findings/leads      the leads that fail a row-level check, partitioned by check_name
    findings/<check>    the failing rows of each table-level check; empty if it passed
    profile/<name>      the null audit, the distinct values of four categorical columns and the date range
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadfunnel.concurrency import run_concurrently, write_together
from leadfunnel.functions.labels import is_won
from leadfunnel.operators import quality
from leadfunnel.schema import LEADS, OUTLIER_HOURS, SOURCES, STAGES
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import work_folder

Period = tuple[date, date]

_NULLABLE_COLUMNS = ("deal_value", "response_bucket")
_CATEGORY_LISTS = {
    "distinct_sources": "lead_source",
    "distinct_stages": "sales_stage",
    "distinct_converted": "converted",
    "distinct_buckets": "response_bucket",
}


def validate(
    leads: DataFrame,
    history: DataFrame,
    output: Folder,
    period: Period | None = None,
    history_summary: DataFrame | None = None,
    reach: DataFrame | None = None,
) -> DataFrame:
    """Run all checks, write their findings and return the report. A failed check doesn't stop the others.

    `period` is the inclusive range of valid lead creation dates; if omitted, that check is skipped.
    If `history_summary` (from `build_history_summary`) is given, the checks aggregate it instead of shuffling the
    history. If `reach` (from `count_reach`) is given, they reuse its stages and counts.
    """
    findings_dir = output.child("findings")
    row_checks = _build_row_checks(period)
    row_findings = quality.explode_findings(
        leads, [(condition, F.lit(name)) for name, condition in row_checks.items()]
    )
    table_checks = {
        "stage_date_violations": partial(
            quality.stage_date_violations, history, history_summary, reach
        ),
        "orphan_history": partial(
            quality.orphan_history, history, leads, history_summary
        ),
        "funnel_monotonicity": lambda: quality.funnel_monotonicity(
            history_summary or history, reach
        ).filter("NOT is_valid"),
        "duplicate_lead_ids": partial(quality.duplicate_lead_ids, leads),
    }

    def write_profile() -> None:
        profile_dir = output.child("profile")
        profile = quality.lead_profile(leads, _CATEGORY_LISTS)
        run_concurrently(
            output.spark,
            *(partial(profile_dir.write, name, df) for name, df in profile.items()),
        )

    with work_folder(output.spark):
        table_findings, flagged_leads, _ = run_concurrently(
            output.spark,
            partial(write_together, findings_dir, table_checks),
            partial(
                findings_dir.write,
                "leads",
                row_findings.withColumnRenamed("finding", "check_name"),
                "check_name",
            ),
            write_profile,
        )

    check_names = F.explode(F.lit([*row_checks, *table_checks])).alias("check_name")
    finding_counts = [
        output.spark.range(1, numPartitions=1).select(
            check_names, F.lit(0).alias("found")
        ),
        flagged_leads.selectExpr("check_name", "1"),
        *(df.selectExpr(f"'{name}'", "1") for name, df in table_findings.items()),
    ]
    report = (
        reduce(DataFrame.union, finding_counts)
        .groupBy("check_name")
        .agg(F.sum("found").alias("findings"))
    )
    return output.write("report", report.selectExpr("*", "findings = 0 AS passed"))


def _build_row_checks(period: Period | None) -> dict[str, Column]:
    """Map each row-level check's name to the condition under which a lead fails it."""
    has_value = F.expr("coalesce(deal_value > 0, false)")
    null_predicate = " OR ".join(
        f"{name} IS NULL" for name in LEADS.columns if name not in _NULLABLE_COLUMNS
    )
    return {
        "missing_values": F.expr(null_predicate),
        "unknown_source": ~F.col("lead_source").isin(*SOURCES),
        "unknown_stage": ~F.col("sales_stage").isin(*STAGES),
        "value_without_conversion": has_value & ~is_won(),
        "conversion_without_value": is_won() & ~has_value,
        "response_outliers": F.col("response_hours") > OUTLIER_HOURS,
        **(
            {"outside_period": ~F.col("date_created").between(*period)}
            if period
            else {}
        ),
    }
