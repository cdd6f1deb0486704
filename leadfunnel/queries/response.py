"""Queries on the effect of response time on conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.operators import response
from leadfunnel.queries import sql_parts as sql
from leadfunnel.sources.tables import read_leads


def conversion_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion metrics per response-time bucket."""
    return response.conversion_by_bucket(read_leads(spark, data_dir))


CONVERSION_BY_BUCKET_SQL = f"""
    SELECT response_bucket, count(*) AS total_leads, {sql.WINS} AS converted,
           {sql.CONVERSION_RATE} AS conversion_rate_pct, {sql.MEAN_HOURS} AS avg_response_hours
    FROM sales_leads GROUP BY ALL
"""


def fast_vs_slow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the conversion rate of leads contacted within one hour with that of all other leads."""
    return response.fast_vs_slow(read_leads(spark, data_dir))


FAST_VS_SLOW_SQL = f"""
    SELECT if(response_hours <= 1, 'Within 1 Hour', 'After 1 Hour') AS response_speed, count(*) AS total_leads,
           {sql.WINS} AS converted, {sql.CONVERSION_RATE} AS conversion_rate_pct
    FROM sales_leads GROUP BY ALL
"""


def response_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the response times of converted and unconverted leads."""
    return response.response_by_outcome(read_leads(spark, data_dir))


RESPONSE_BY_OUTCOME_SQL = f"""
    SELECT converted, {sql.MEAN_HOURS} AS avg_response_hour, min(response_hours) AS min_response_hour,
           max(response_hours) AS max_response_hour
    FROM sales_leads GROUP BY ALL
"""


def response_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response-time statistics per source, including the share of leads contacted within one hour."""
    return response.response_by_source(read_leads(spark, data_dir))


RESPONSE_BY_SOURCE_SQL = f"""
    SELECT lead_source, {sql.MEAN_HOURS} AS avg_response_hours, min(response_hours) AS fastest_response,
           max(response_hours) AS slowest_response, sum(fast)::BIGINT AS responded_within_1hr,
           {sql.rounded_ratio_sql("100 * sum(fast)", "count(*)")} AS pct_within_1hr
    FROM (SELECT *, (response_hours <= 1)::INT AS fast FROM sales_leads) GROUP BY ALL
"""


def sla_uplift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uplift per source of a one-hour SLA, assuming slow leads would convert at the fast-lead rate."""
    return response.sla_uplift_estimate(read_leads(spark, data_dir))


SLA_UPLIFT_ESTIMATE_SQL = f"""
    WITH sources AS (
        SELECT lead_source, count(*) FILTER (fast) AS fast_leads, count(*) FILTER (NOT fast) AS slow_leads,
               slow_leads::HUGEINT * count(*) FILTER (fast AND won)
                   - fast_leads::HUGEINT * count(*) FILTER (won AND NOT fast) AS gain,
               (sum(deal_value) FILTER (won))::HUGEINT AS revenue, count(deal_value) FILTER (won) AS deals
        FROM (SELECT *, (response_hours <= 1) IS TRUE AS fast, converted = 'Yes' AS won FROM sales_leads)
        GROUP BY 1
    )
    SELECT lead_source, fast_leads, slow_leads, {sql.rounded_ratio_sql("gain", "fast_leads")} AS extra_conversions,
           {sql.rounded_ratio_sql("gain * revenue", "fast_leads * deals", 22, 0)} AS extra_revenue
    FROM sources
"""
