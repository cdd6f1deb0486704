"""Reporting views. Each function registers its view in the session so that SQL can query it by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.operators import views
from leadfunnel.plans import publish
from leadfunnel.queries import sql_parts as sql
from leadfunnel.queries.trends import MONTHLY_TREND_SQL
from leadfunnel.schema import HISTORY, LEADS, RESPONSE_BUCKETS
from leadfunnel.sources.tables import get_table_sql_reference


def _tables(spark: SparkSession, data_dir: str) -> list[str]:
    return [get_table_sql_reference(spark, data_dir, spec) for spec in (LEADS, HISTORY)]


def _publish_and_read_view(
    spark: SparkSession, data_dir: str, view: views.View
) -> DataFrame:
    publish.publish_views(spark, *_tables(spark, data_dir), views=[view])
    return spark.table(view.name)


def vw_source_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """View of volume, conversion, revenue and response time per source."""
    return _publish_and_read_view(spark, data_dir, views.SOURCE_PERFORMANCE)


VW_SOURCE_PERFORMANCE_SQL = f"""
    SELECT lead_source, count(*) AS total_leads, {sql.WINS} AS converted_leads,
           {sql.CONVERSION_RATE} AS conversion_rate_pct, {sql.MEAN_WON_DEAL} AS avg_deal_value,
           {sql.REVENUE_OR_ZERO} AS total_revenue, {sql.MEAN_HOURS} AS avg_response_hours
    FROM sales_leads GROUP BY ALL
"""


def vw_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """View of leads, conversions and revenue per month."""
    return _publish_and_read_view(spark, data_dir, views.MONTHLY_TREND)


VW_MONTHLY_TREND_SQL = f"SELECT * EXCLUDE avg_response_hours FROM ({MONTHLY_TREND_SQL})"


def vw_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """View of the distinct lead count per stage."""
    return _publish_and_read_view(spark, data_dir, views.FUNNEL)


VW_FUNNEL_SQL = f"FROM {sql.REACH}"


def vw_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """View of stage-to-stage drop-off, with a sort key and a zero rate for the first stage."""
    return _publish_and_read_view(spark, data_dir, views.DROPOFF)


VW_DROPOFF_SQL = f"""
    SELECT * EXCLUDE before REPLACE (if(before IS NULL, 0, drop_off_rate_pct) AS drop_off_rate_pct)
    FROM {sql.DROPOFF}
"""


def vw_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """View of conversion per response bucket, with a sort key that orders buckets from fastest to slowest."""
    return _publish_and_read_view(spark, data_dir, views.RESPONSE_TIME)


VW_RESPONSE_TIME_SQL = f"""
    SELECT response_bucket, coalesce(list_position({list(RESPONSE_BUCKETS)}, response_bucket), 0) AS bucket_order,
           count(*) AS total_leads, {sql.WINS} AS converted, {sql.CONVERSION_RATE} AS conversion_rate_pct
    FROM sales_leads GROUP BY ALL
"""


def vw_full_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """View of all leads with conversion flag, quarter, response speed, funnel start, close date and days to close."""
    return _publish_and_read_view(spark, data_dir, views.FULL_DATA)


VW_FULL_DATA_SQL = f"""
    WITH starts AS (
        SELECT lead_id, entry_date AS funnel_start_date FROM lead_stage_history WHERE stage = 'Initial Contact'
    ),
    closes AS (SELECT lead_id, entry_date AS close_date FROM lead_stage_history WHERE stage = 'Deal Closed')
    SELECT sales_leads.* EXCLUDE (deal_value, month, month_num), (converted = 'Yes')::INT AS converted_flag,
           deal_value, month, month_num, {sql.QUARTER} AS quarter, {sql.SPEED_LABEL} AS response_speed,
           funnel_start_date, close_date, (close_date - funnel_start_date)::INT AS days_to_close
    FROM sales_leads LEFT JOIN starts USING (lead_id) LEFT JOIN closes USING (lead_id)
"""


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace all six views, and verify that each can be queried."""
    publish.publish_views(spark, *_tables(spark, data_dir))
    return publish.view_inventory(spark)


PUBLISH_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{view_name}' AS view_name, count(*) AS row_count, coalesce({total_expr}, 0)::BIGINT AS lead_total FROM ({view_sql})"
    for view_name, total_expr, view_sql in [
        ("vw_source_performance", "sum(total_leads)", VW_SOURCE_PERFORMANCE_SQL),
        ("vw_monthly_trend", "sum(total_leads)", VW_MONTHLY_TREND_SQL),
        ("vw_funnel", "sum(leads_reached)", VW_FUNNEL_SQL),
        ("vw_dropoff", "sum(leads_reached)", VW_DROPOFF_SQL),
        ("vw_response_time", "sum(total_leads)", VW_RESPONSE_TIME_SQL),
        ("vw_full_data", "count(DISTINCT lead_id)", VW_FULL_DATA_SQL),
    ]
)
