"""Incremental update queries. Each seeds a store from the data folder's tables, which are never modified."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadfunnel.plans import maintain, nightly
from leadfunnel.queries import sql_parts as sql
from leadfunnel.queries import views
from leadfunnel.queries.quality import REPORTING_PERIOD
from leadfunnel.schema import MONEY_TOTAL
from leadfunnel.sources.catalog import quote_identifier
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import create_scratch_folder
from leadfunnel.sources.tables import (
    read_events,
    read_history,
    read_leads,
    read_raw_leads,
)

# Columns used to summarize each view: one label column to group by and two columns to sum.
_VIEW_TOTALS = {
    "vw_source_performance": ("lead_source", "total_leads", "total_revenue"),
    "vw_monthly_trend": ("month_label", "total_leads", "monthly_revenue"),
    "vw_response_time": ("response_bucket", "total_leads", "converted"),
    "vw_funnel": ("stage", "leads_reached", "stage_order"),
    "vw_dropoff": ("stage", "leads_reached", "leads_dropped"),
    "vw_full_data": ("lead_source", "converted_flag", "days_to_close"),
}


def _create_seeded_store(spark: SparkSession, data_dir: str) -> Folder:
    store = create_scratch_folder(spark, "store")
    maintain.seed_table(
        maintain.get_lead_table(store), lambda: read_leads(spark, data_dir)
    )
    return store


def merge_lead_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned export of new and changed leads into the lead table, keeping one row per lead."""
    return maintain.merge_lead_export(
        read_raw_leads(spark, data_dir), _create_seeded_store(spark, data_dir)
    )


MERGE_LEAD_EXPORT_SQL = f"""
    WITH changed AS (FROM {sql.LATEST_EXPORT} EXCEPT FROM sales_leads)
    SELECT *, if(lead_id IN (SELECT lead_id FROM sales_leads), 'updated', 'inserted') AS merge_action FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM sales_leads ANTI JOIN changed USING (lead_id)
"""


def refresh_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored monthly summary after a merge, rewriting only the affected months."""
    store = _create_seeded_store(spark, data_dir)
    maintain.refresh_monthly_trend(store)
    maintain.merge_lead_export(read_raw_leads(spark, data_dir), store)
    return maintain.refresh_monthly_trend(store)


REFRESH_MONTHLY_TREND_SQL = f"""
    WITH merged AS ({MERGE_LEAD_EXPORT_SQL}),
    touched AS (
        SELECT month_num, month FROM merged WHERE merge_action != 'unchanged'
        UNION
        SELECT month_num, month FROM sales_leads
        WHERE lead_id IN (SELECT lead_id FROM merged WHERE merge_action = 'updated')
    )
    SELECT month_num, month AS month_label, count(*) AS total_leads, {sql.WINS} AS conversions,
           {sql.CONVERSION_RATE} AS conversion_rate_pct, {sql.REVENUE_OR_ZERO} AS monthly_revenue,
           EXISTS (FROM touched WHERE touched.month_num IS NOT DISTINCT FROM merged.month_num
                                  AND touched.month IS NOT DISTINCT FROM merged.month) AS refreshed
    FROM merged GROUP BY month_num, month
"""


def append_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new, deduplicated stage entries from the event feed to the history, assigning IDs and skipping orphans."""
    store = create_scratch_folder(spark, "store")
    maintain.seed_table(
        maintain.get_history_table(store), lambda: read_history(spark, data_dir)
    )
    lead_ids_df = (
        read_leads(spark, data_dir)
        .select("lead_id")
        .union(read_raw_leads(spark, data_dir).select("lead_id"))
    )
    return maintain.append_stage_history(
        read_events(spark, data_dir), lead_ids_df, store
    )


APPEND_STAGE_HISTORY_SQL = f"""
    WITH entries AS (
        SELECT lead_id, stage, stage_order, entry_date
        FROM {sql.STAGE_CHANGES} ANTI JOIN lead_stage_history USING (lead_id, stage, entry_date)
        WHERE stage_order > 0 AND entry_date IS NOT NULL
          AND lead_id IN (SELECT lead_id FROM sales_leads UNION SELECT lead_id FROM raw_leads)
        GROUP BY ALL
    )
    SELECT (SELECT greatest(max(history_id), 0) FROM lead_stage_history)
               + row_number() OVER (ORDER BY lead_id, stage_order, entry_date) AS history_id, *
    FROM entries
"""


def nightly_refresh(
    spark: SparkSession, data_dir: str, namespace: str = "lead_store"
) -> DataFrame:
    """Run the nightly merge, append and reports, and return totals for the six catalog views before and after."""
    store = create_scratch_folder(spark, "store")
    maintain.seed_store(store, data_dir)
    nightly.publish_store(store, namespace)
    before_df = _snapshot_view_totals(store, namespace, "before")
    raw_df = read_raw_leads(spark, data_dir)
    events_df = read_events(spark, data_dir)
    nightly.nightly_refresh(raw_df, events_df, store, namespace, REPORTING_PERIOD)
    return before_df.union(_snapshot_view_totals(store, namespace, "after"))


def _snapshot_view_totals(store: Folder, namespace: str, phase: str) -> DataFrame:
    totals_dfs = (
        store.spark.sql(f"SELECT * FROM {quote_identifier(namespace, view)}")
        .groupBy(
            F.lit(phase).alias("phase"),
            F.lit(view).alias("view_name"),
            F.col(label_col).alias("label"),
        )
        .agg(
            F.count("*").alias("view_rows"),
            F.zeroifnull(F.sum(first_col)).alias("first_sum"),
            F.zeroifnull(F.sum(second_col)).cast(MONEY_TOTAL).alias("second_sum"),
        )
        for view, (label_col, first_col, second_col) in _VIEW_TOTALS.items()
    )
    return store.child("view_totals").write(phase, reduce(DataFrame.union, totals_dfs))


_VIEW_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT '{view}' AS view_name, {label} AS label, count(*) AS view_rows,
               coalesce(sum({first}), 0)::BIGINT AS first_sum, coalesce(sum({second}), 0)::DECIMAL(22, 0) AS second_sum
        FROM ({getattr(views, f"{view.upper()}_SQL")}) GROUP BY ALL"""
    for view, (label, first, second) in _VIEW_TOTALS.items()
)
NIGHTLY_REFRESH_SQL = f"""
    WITH merged AS ({MERGE_LEAD_EXPORT_SQL}),
    appended AS (FROM lead_stage_history UNION ALL FROM ({APPEND_STAGE_HISTORY_SQL}))
    SELECT 'before' AS phase, * FROM ({_VIEW_TOTALS_SQL})
    UNION ALL
    SELECT 'after', *
    FROM (WITH sales_leads AS (SELECT * EXCLUDE merge_action FROM merged), lead_stage_history AS (FROM appended)
          {_VIEW_TOTALS_SQL})
"""
