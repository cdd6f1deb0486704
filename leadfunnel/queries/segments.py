"""Queries on performance by lead segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.operators import segments
from leadfunnel.queries import sql_parts as sql
from leadfunnel.sources.tables import read_leads


def source_speed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion metrics and average deal value by lead source and response speed."""
    return segments.source_speed_segments(read_leads(spark, data_dir))


SOURCE_SPEED_SEGMENTS_SQL = f"""
    SELECT lead_source, {sql.SPEED_LABEL} AS response_speed, count(*) AS leads, {sql.WINS} AS converted,
           {sql.CONVERSION_RATE} AS conversion_rate_pct, {sql.MEAN_WON_DEAL} AS avg_deal_value
    FROM sales_leads GROUP BY ALL
"""


def top_quartile_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the top quartile of deals by value, grouped by lead source."""
    return segments.top_quartile_deals(read_leads(spark, data_dir))


TOP_QUARTILE_DEALS_SQL = f"""
    SELECT lead_source, count(*) AS high_value_deals, {sql.mean("deal_value", 12, 0)} AS avg_deal_value,
           {sql.REVENUE} AS total_revenue
    FROM (FROM sales_leads
          QUALIFY row_number() OVER (ORDER BY deal_value DESC NULLS LAST, lead_id DESC)
                  <= count(deal_value) OVER () // 4)
    GROUP BY ALL
"""


def fast_unconverted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unconverted leads that were contacted within one hour, by source and furthest stage."""
    return segments.fast_unconverted(read_leads(spark, data_dir))


FAST_UNCONVERTED_SQL = f"""
    SELECT lead_source, sales_stage AS furthest_stage, count(*) AS leads, {sql.MEAN_HOURS} AS avg_response_hours
    FROM sales_leads WHERE converted = 'No' AND response_hours <= 1 GROUP BY ALL
"""


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of conversion and revenue by source, response bucket and quarter, for dashboard filters."""
    return segments.segment_cube(read_leads(spark, data_dir))


SEGMENT_CUBE_SQL = f"""
    SELECT grouping(lead_source, response_bucket, quarter)::INT AS rollup_level,
           lead_source, response_bucket, quarter, count(*) AS total_leads, {sql.WINS} AS converted,
           {sql.CONVERSION_RATE} AS conversion_rate_pct, {sql.REVENUE_OR_ZERO} AS revenue
    FROM (SELECT *, {sql.QUARTER} AS quarter FROM sales_leads)
    GROUP BY CUBE (lead_source, response_bucket, quarter) HAVING count(*) > 0
"""
