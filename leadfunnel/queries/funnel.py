"""Funnel reach and drop-off queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.operators import funnel
from leadfunnel.queries import sql_parts as sql
from leadfunnel.schema import STAGE_COLUMNS, STAGES
from leadfunnel.sources.tables import read_history, read_leads

# One row per lead for each of the five stages, with the first entry date (null if the stage was never reached).
_LEADS_BY_STAGE = f"""(
    SELECT *, (SELECT min(entry_date) FROM lead_stage_history entry
               WHERE entry.lead_id = lead.lead_id AND entry.stage = lead.stage) AS entered
    FROM (SELECT *, unnest({list(STAGES)}) AS stage, unnest(range(1, 6))::TINYINT AS stage_order
          FROM sales_leads) lead)"""


def final_stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of leads by final stage."""
    return funnel.final_stage_distribution(read_leads(spark, data_dir))


FINAL_STAGE_DISTRIBUTION_SQL = f"""
    SELECT sales_stage AS final_stage, count(*) AS lead_count,
           {sql.rounded_ratio_sql("100 * count(*)", "sum(count(*)) OVER ()")} AS pct_of_total
    FROM sales_leads GROUP BY 1
"""


def funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct leads that reached each stage."""
    return funnel.funnel_reach(read_history(spark, data_dir))


FUNNEL_REACH_SQL = f"FROM {sql.REACH}"


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's drop-off from the previous stage."""
    return funnel.funnel_dropoff(read_history(spark, data_dir))


FUNNEL_DROPOFF_SQL = f"SELECT * EXCLUDE (stage_order, before) FROM {sql.DROPOFF}"


def funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts per source, pivoted to one column per stage."""
    return funnel.funnel_by_source(
        read_leads(spark, data_dir), read_history(spark, data_dir)
    )


FUNNEL_BY_SOURCE_SQL = f"""
    SELECT lead_source,
           {", ".join(f"count(*) FILTER ('{s}' IN stages) AS {name}" for s, name in zip(STAGES, STAGE_COLUMNS))},
           count(*) AS total_leads
    FROM sales_leads NATURAL JOIN (SELECT lead_id, list(stage) AS stages FROM lead_stage_history GROUP BY ALL)
    GROUP BY ALL
"""


def dropoff_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-off per stage for each combination of source and response speed."""
    return funnel.dropoff_by_segment(
        read_leads(spark, data_dir), read_history(spark, data_dir)
    )


DROPOFF_BY_SEGMENT_SQL = f"""
    WITH reach AS (
        SELECT lead_source, {sql.SPEED_LABEL} AS response_speed, stage, stage_order, count(entered) AS leads_reached
        FROM {_LEADS_BY_STAGE} GROUP BY ALL
    )
    SELECT * EXCLUDE before FROM {sql.dropoff_sql("reach", segment="lead_source, response_speed")}
"""


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads in each monthly cohort that reached each stage within 7, 30 and 90 days of creation."""
    return funnel.cohort_funnel(
        read_leads(spark, data_dir), read_history(spark, data_dir)
    )


COHORT_FUNNEL_SQL = f"""
    SELECT date_trunc('month', date_created)::DATE AS cohort_month, stage, stage_order,
           count(*) AS cohort_leads, count(entered) AS leads_reached,
           count(*) FILTER (entered <= date_created + 7) AS reached_7d,
           count(*) FILTER (entered <= date_created + 30) AS reached_30d,
           count(*) FILTER (entered <= date_created + 90) AS reached_90d
    FROM {_LEADS_BY_STAGE} GROUP BY ALL
"""


def days_to_close_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales cycle length per source, in days from first contact to close."""
    return funnel.days_to_close_by_source(
        read_leads(spark, data_dir), read_history(spark, data_dir)
    )


DAYS_TO_CLOSE_BY_SOURCE_SQL = f"""
    WITH cycles AS (
        SELECT lead_id, (min(entry_date) FILTER (stage = 'Deal Closed')
                         - min(entry_date) FILTER (stage = 'Initial Contact'))::INT AS days
        FROM lead_stage_history GROUP BY ALL
    )
    SELECT lead_source, count(*) AS closed_leads, {sql.mean("days")} AS avg_days,
           median(days)::DECIMAL(18, 1) AS median_days,
           list(days ORDER BY days)[ceil(9 * count(*) / 10)::BIGINT] AS p90_days, max(days) AS max_days
    FROM sales_leads NATURAL JOIN cycles WHERE days IS NOT NULL GROUP BY ALL
"""
