"""Conversion and revenue queries by lead source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.operators import channels, spend
from leadfunnel.queries import sql_parts as sql
from leadfunnel.schema import SPEND
from leadfunnel.sources.tables import read_leads, read_table


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall KPIs: leads, conversions, conversion rate, revenue, and average deal value and response time."""
    return channels.overall_kpis(read_leads(spark, data_dir))


OVERALL_KPIS_SQL = f"""
    SELECT count(*) AS total_leads, if(count(*) > 0, {sql.WINS}, NULL) AS total_converted,
           {sql.CONVERSION_RATE} AS conversion_rate_pct, {sql.REVENUE} AS total_revenue,
           {sql.mean("deal_value", 12, 0)} AS avg_deal_value, {sql.MEAN_HOURS} AS avg_response_hours
    FROM sales_leads
"""


def source_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize leads, conversions and revenue per source."""
    return channels.source_overview(read_leads(spark, data_dir))


SOURCE_OVERVIEW_SQL = f"""
    SELECT lead_source, count(*) AS total_leads, {sql.WINS} AS converted, {sql.CONVERSION_RATE} AS conversion_rate_pct,
           {sql.REVENUE} AS revenue
    FROM sales_leads GROUP BY ALL
"""


def source_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate, deal value, revenue, revenue share and response time per source."""
    return channels.source_performance(read_leads(spark, data_dir))


SOURCE_PERFORMANCE_SQL = f"""
    SELECT lead_source, count(*) AS total_leads, {sql.WINS} AS converted, {sql.CONVERSION_RATE} AS conversion_rate_pct,
           {sql.MEAN_WON_DEAL} AS avg_deal_value, {sql.REVENUE} AS total_revenue,
           {sql.MEAN_HOURS} AS avg_response_hours,
           {sql.rounded_ratio_sql("100 * sum(deal_value)", "sum(sum(deal_value)) OVER ()")} AS revenue_share_pct
    FROM sales_leads GROUP BY 1
"""


def source_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each source's conversion rate against the company average; values above 100 outperform it."""
    return channels.source_index(read_leads(spark, data_dir))


SOURCE_INDEX_SQL = f"""
    SELECT lead_source, {sql.rounded_ratio_sql("100 * won", "n")} AS conversion_rate_pct,
           {sql.rounded_ratio_sql("100 * sum(won) OVER ()", "sum(n) OVER ()")} AS company_avg_pct,
           {sql.rounded_ratio_sql("100 * won * sum(n) OVER ()", "n * sum(won) OVER ()", 18, 0)} AS performance_index
    FROM (SELECT lead_source, count(*) AS n, {sql.WINS} AS won FROM sales_leads GROUP BY ALL)
"""


def source_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% Wilson confidence interval for each source's conversion rate and compare it to the company rate."""
    return channels.source_rate_intervals(read_leads(spark, data_dir))


SOURCE_RATE_INTERVALS_SQL = f"""
    WITH sources AS (
        SELECT lead_source, count(*) AS n, {sql.CONVERSION_RATE} AS conversion_rate_pct, {sql.WINS} / n AS rate,
               sum({sql.WINS}) OVER () / sum(count(*)) OVER () AS company_rate
        FROM sales_leads GROUP BY 1
    ),
    roots AS (
        SELECT *, 1.959963984540054 ** 2 / n AS k, sqrt(k * k + 4 * k * rate * (1 - rate)) AS gap,
               (2 * rate + k - gap) / (2 + 2 * k) AS low, (2 * rate + k + gap) / (2 + 2 * k) AS high
        FROM sources
    )
    SELECT lead_source, n AS total_leads, conversion_rate_pct, (100 * low)::DECIMAL(18, 1) AS rate_low_pct,
           (100 * high)::DECIMAL(18, 1) AS rate_high_pct,
           CASE WHEN (rate - company_rate) ** 2 <= k * company_rate * (1 - company_rate) THEN 'unclear'
                WHEN rate > company_rate THEN 'above' ELSE 'below' END AS versus_company
    FROM roots
"""


def revenue_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by revenue per lead, including unconverted leads."""
    return channels.revenue_per_lead(read_leads(spark, data_dir))


REVENUE_PER_LEAD_SQL = f"""
    SELECT lead_source, count(*) AS total_lead, {sql.REVENUE} AS total_revenue,
           {sql.rounded_ratio_sql(sql.REVENUE, "count(*)", 12, 0)} AS revenue_per_lead
    FROM sales_leads GROUP BY ALL
"""


def source_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate, response time, deal value and revenue per lead for each source."""
    return channels.source_efficiency(read_leads(spark, data_dir))


SOURCE_EFFICIENCY_SQL = f"""
    SELECT lead_source, {sql.CONVERSION_RATE} AS conversion_rate_pct, {sql.MEAN_HOURS} AS avg_response_hours,
           {sql.MEAN_WON_DEAL} AS avg_deal_value,
           {sql.rounded_ratio_sql(sql.REVENUE_OR_ZERO, "count(*)", 12, 0)} AS revenue_per_lead
    FROM sales_leads GROUP BY ALL
"""


def channel_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per lead, cost per conversion and return on spend by channel and month."""
    return spend.channel_return_on_spend(
        read_leads(spark, data_dir), read_table(spark, data_dir, SPEND)
    )


CHANNEL_RETURN_ON_SPEND_SQL = f"""
    SELECT lead_source, date_trunc('month', day)::DATE AS month_start,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS spend,
           count(lead_id) AS total_leads, {sql.WINS} AS converted_leads, {sql.REVENUE_OR_ZERO} AS revenue,
           {sql.rounded_ratio_sql("100 * spend", "100 * total_leads", 22, 2)} AS cost_per_lead,
           {sql.rounded_ratio_sql("100 * spend", "100 * converted_leads", 22, 2)} AS cost_per_conversion,
           if(spend > 0, {sql.rounded_ratio_sql("100 * revenue", "100 * spend", 22, 2)}, NULL) AS return_on_spend
    FROM (SELECT *, date_created AS day FROM sales_leads
          UNION ALL BY NAME
          SELECT {sql.title_case_sql("lead_source")} AS lead_source, spend_date AS day, amount FROM marketing_spend)
    GROUP BY 1, 2
"""
