"""Batch jobs that produce multiple outputs in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.plans import end_to_end
from leadfunnel.plans.analyse import run_analysis
from leadfunnel.plans.publish import write_dashboard_extracts
from leadfunnel.queries import sql_parts as sql
from leadfunnel.schema import STAGE_COLUMNS, STAGES
from leadfunnel.sources.scratch import create_scratch_folder
from leadfunnel.sources.tables import read_history, read_leads


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the 21 overview and business reports, and return the key findings."""
    return run_analysis(
        read_leads(spark, data_dir),
        read_history(spark, data_dir),
        create_scratch_folder(spark, "analysis"),
    )


ANALYSIS_REPORT_SQL = " UNION ALL ".join(
    f"""(SELECT '{finding}' AS finding, {label_col} AS label, ({metric_expr})::DECIMAL(18, 1) AS value
         FROM {relation} GROUP BY {label_col} HAVING {label_col} IS NOT NULL AND value IS NOT NULL
         ORDER BY value {direction}, label LIMIT 1)"""
    for finding, relation, label_col, metric_expr, direction in [
        ("best_source", "sales_leads", "lead_source", sql.CONVERSION_RATE, "DESC"),
        ("worst_source", "sales_leads", "lead_source", sql.CONVERSION_RATE, "ASC"),
        ("best_bucket", "sales_leads", "response_bucket", sql.CONVERSION_RATE, "DESC"),
        ("worst_bucket", "sales_leads", "response_bucket", sql.CONVERSION_RATE, "ASC"),
        ("peak_month", "sales_leads", "month", "count(*)", "DESC"),
        ("quiet_month", "sales_leads", "month", "count(*)", "ASC"),
        (
            "richest_source",
            "sales_leads",
            "lead_source",
            sql.rounded_ratio_sql(sql.REVENUE_OR_ZERO, "count(*)"),
            "DESC",
        ),
        ("leakiest_stage", sql.DROPOFF, "stage", "max(drop_off_rate_pct)", "DESC"),
    ]
)


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts for the seven dashboard panels in one consistent run."""
    leads = read_leads(spark, data_dir)
    history = read_history(spark, data_dir)
    return write_dashboard_extracts(
        leads, history, create_scratch_folder(spark, "dashboard")
    )


_MEASURES = {
    "leads": "count(*)",
    "won": sql.WINS,
    "rate": sql.CONVERSION_RATE,
    "revenue": sql.REVENUE_OR_ZERO,
    "avg_deal": sql.MEAN_WON_DEAL,
    "avg_hours": sql.MEAN_HOURS,
    "reached": "count(DISTINCT lead_id)",
}
DASHBOARD_EXTRACTS_SQL = " UNION ALL ".join(
    f"""SELECT '{panel}' AS panel, {label_expr} AS label, '{measure}' AS measure,
               ({_MEASURES[measure]})::DECIMAL(24, 1) AS value
        FROM {table} GROUP BY label"""
    for panel, table, label_expr, measures in [
        ("kpi", "sales_leads", "'All'", "leads won rate revenue avg_deal avg_hours"),
        (
            "source_table",
            "sales_leads",
            "lead_source",
            "leads won rate revenue avg_deal avg_hours",
        ),
        ("source_conversion", "sales_leads", "lead_source", "rate"),
        ("response_speed", "sales_leads", "response_bucket", "rate"),
        ("revenue_volume", "sales_leads", "lead_source", "leads revenue"),
        ("monthly_volume", "sales_leads", "month", "leads won"),
        ("funnel", "lead_stage_history", "stage", "reached"),
    ]
    for measure in measures.split()
)


def raw_to_dashboard(
    spark: SparkSession, data_dir: str, namespace: str = "lead_export"
) -> DataFrame:
    """Run the end-to-end pipeline from raw export to published views, and return a scorecard per source."""
    return end_to_end.raw_to_dashboard(
        spark, data_dir, create_scratch_folder(spark, "export").root, namespace
    )


_STAGES_PASSED = ", ".join(
    f"count(*) FILTER (sales_stage IN {list(STAGES[stage_index:])}) AS {col_name}"
    for stage_index, col_name in enumerate(STAGE_COLUMNS)
)
RAW_TO_DASHBOARD_SQL = f"""
    SELECT lead_source, count(*) AS total_leads, {sql.WINS} AS converted_leads,
           {sql.CONVERSION_RATE} AS conversion_rate_pct, {sql.REVENUE_OR_ZERO} AS total_revenue,
           {sql.MEAN_HOURS} AS avg_response_hours, {_STAGES_PASSED}
    FROM {sql.LATEST_EXPORT} GROUP BY ALL
"""


def rebuilt_history_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the export's stage history and return entries whose date is null or precedes the previous stage's."""
    return end_to_end.store_export(
        data_dir, create_scratch_folder(spark, "export")
    ).history_findings


REBUILT_HISTORY_FINDINGS_SQL = f"""
    WITH contacts AS (SELECT lead_id, min(first_contact_time) AS contacted FROM raw_leads GROUP BY ALL),
    history AS (
        SELECT lead_id, stage, stage_order,
               coalesce(min(entry_date), min(contacted) FILTER (stage_order = 1)) AS entry_date
        FROM {sql.LATEST_EXPORT} JOIN contacts USING (lead_id)
        JOIN {sql.FUNNEL_STAGES} ON stage_order <= list_position({list(STAGES)}, sales_stage)
        LEFT JOIN {sql.STAGE_CHANGES} USING (lead_id, stage, stage_order)
        GROUP BY ALL
    )
    SELECT *, (SELECT arg_max(lower.entry_date, lower.stage_order) FROM history lower
               WHERE lower.lead_id = own.lead_id AND lower.stage_order < own.stage_order) AS prev_entry_date,
           if(entry_date IS NULL, 'not_null', 'date_order') AS rule
    FROM history own WHERE entry_date IS NULL OR entry_date < prev_entry_date
"""
