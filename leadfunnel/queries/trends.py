"""Queries on lead volume and conversion trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.operators import trends
from leadfunnel.queries import sql_parts as sql
from leadfunnel.sources.tables import read_leads


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads, conversions, revenue and average response time per month."""
    return trends.monthly_trend(read_leads(spark, data_dir))


MONTHLY_TREND_SQL = f"""
    SELECT month_num, month AS month_label, count(*) AS total_leads, {sql.WINS} AS conversions,
           {sql.CONVERSION_RATE} AS conversion_rate_pct, {sql.REVENUE_OR_ZERO} AS monthly_revenue,
           {sql.MEAN_HOURS} AS avg_response_hours
    FROM sales_leads GROUP BY ALL
"""


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads, conversions and revenue per quarter."""
    return trends.quarterly_trend(read_leads(spark, data_dir))


QUARTERLY_TREND_SQL = f"""
    SELECT {sql.QUARTER} AS quarter, count(*) AS total_leads, {sql.WINS} AS conversions,
           {sql.CONVERSION_RATE} AS conversion_rate_pct, {sql.REVENUE_OR_ZERO} AS quarterly_revenue
    FROM sales_leads GROUP BY ALL
"""


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth in lead volume."""
    return trends.month_over_month(read_leads(spark, data_dir))


MONTH_OVER_MONTH_SQL = f"""
    SELECT *, leads - prev_month_leads AS mom_change,
           {sql.rounded_ratio_sql("100 * mom_change", "prev_month_leads")} AS mom_growth_pct
    FROM (SELECT month_num, month, count(*) AS leads,
                 lag(count(*)) OVER (ORDER BY month_num NULLS FIRST, month NULLS FIRST) AS prev_month_leads
          FROM sales_leads GROUP BY 1, 2)
"""


def source_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads by month and source."""
    return trends.source_mix_by_month(read_leads(spark, data_dir))


SOURCE_MIX_BY_MONTH_SQL = "SELECT month_num, month, lead_source, count(*) AS leads FROM sales_leads GROUP BY ALL"


def monthly_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly conversion rate differences into mix and rate effects across source and speed segments."""
    return trends.monthly_rate_breakdown(read_leads(spark, data_dir))


def rolling_lead_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily leads per source, with rolling 7-day and 28-day totals and the 28-day conversion rate."""
    return trends.rolling_lead_volume(read_leads(spark, data_dir))


ROLLING_LEAD_VOLUME_SQL = f"""
    SELECT day.lead_source, day.date_created,
           count(*) FILTER (lead.date_created = day.date_created) AS leads,
           count(*) FILTER (lead.date_created > day.date_created - 7) AS leads_7d,
           count(*) AS leads_28d, {sql.CONVERSION_RATE} AS conversion_rate_28d_pct
    FROM (SELECT DISTINCT lead_source, date_created FROM sales_leads) day
    JOIN sales_leads lead
      ON lead.lead_source = day.lead_source AND day.date_created - lead.date_created BETWEEN 0 AND 27
    GROUP BY 1, 2
"""
