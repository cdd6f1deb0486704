"""Queries that clean the raw export, step by step or end to end, and rebuild its stage history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.operators import cleaning
from leadfunnel.plans.prepare import export_cleaned_leads, export_stage_history
from leadfunnel.queries import sql_parts as sql
from leadfunnel.sources.scratch import create_scratch_folder
from leadfunnel.sources.tables import read_events, read_raw_leads


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case the sources and stages in the raw export."""
    return cleaning.standardize_categories(read_raw_leads(spark, data_dir))


STANDARDIZE_CATEGORIES_SQL = f"SELECT * EXCLUDE original FROM {sql.STANDARDIZED}"


def nullify_invalid_deal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zero and negative deal values in the raw export with null."""
    return cleaning.nullify_invalid_deal_values(read_raw_leads(spark, data_dir))


NULLIFY_INVALID_DEAL_VALUES_SQL = """
    SELECT * REPLACE (if(deal_value <= 0, NULL, deal_value) AS deal_value) FROM raw_leads
"""


def impute_response_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the raw export's categories, then impute missing response times with each source's median."""
    return cleaning.impute_response_hours(standardize_categories(spark, data_dir))


IMPUTE_RESPONSE_HOURS_SQL = f"""
    SELECT lead_id, lead_source, date_created, original.first_contact_time, response_hours, sales_stage,
           converted, original.deal_value, exported_at
    FROM {sql.CLEANED}
"""


def derive_first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing first contact dates in the raw export from the recorded response times."""
    return cleaning.derive_first_contact(read_raw_leads(spark, data_dir))


DERIVE_FIRST_CONTACT_SQL = """
    SELECT * REPLACE (
        coalesce(first_contact_time, (date_created + to_minutes((response_hours * 60)::BIGINT))::DATE)
            AS first_contact_time)
    FROM raw_leads
"""


def add_response_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the bucket of each recorded response time to the raw export."""
    return cleaning.add_response_bucket(read_raw_leads(spark, data_dir))


ADD_RESPONSE_BUCKET_SQL = f"SELECT *, {sql.response_bucket_sql('response_hours')} AS response_bucket FROM raw_leads"


def add_month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the label and number of each lead's creation month to the raw export."""
    return cleaning.add_month_columns(read_raw_leads(spark, data_dir))


ADD_MONTH_COLUMNS_SQL = f"SELECT *, {sql.MONTH_COLUMNS} FROM raw_leads"


def clean_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to the raw export in order and write the cleaned lead files."""
    return export_cleaned_leads(
        read_raw_leads(spark, data_dir), create_scratch_folder(spark, "cleaning")
    )


CLEAN_LEADS_SQL = f"SELECT {sql.LEAD_COLUMNS} FROM {sql.CLEANED}"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of values changed by cleaning and the median response time used for imputation, per source."""
    return cleaning.cleaning_audit(read_raw_leads(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
    WITH changes AS (
        SELECT lead_source, count(*) AS raw_rows,
               count(*) FILTER (lead_source IS DISTINCT FROM original.lead_source) AS sources_changed,
               count(*) FILTER (sales_stage IS DISTINCT FROM original.sales_stage) AS stages_changed,
               count(original.deal_value) - count(deal_value) AS values_removed,
               count(response_hours) - count(original.response_hours) AS hours_filled,
               count(first_contact_time) - count(original.first_contact_time) AS contacts_filled
        FROM {sql.CLEANED} GROUP BY ALL
    )
    FROM changes
    LEFT JOIN (SELECT lead_source, {sql.MEDIAN_HOURS} AS median_hours FROM {sql.STANDARDIZED} GROUP BY ALL)
    USING (lead_source)
"""


def build_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each raw lead's final stage into one dated history row per stage reached, and export the rows."""
    raw_df = read_raw_leads(spark, data_dir)
    events_df = read_events(spark, data_dir)
    return export_stage_history(
        raw_df, events_df, create_scratch_folder(spark, "history")
    )


BUILD_STAGE_HISTORY_SQL = f"""
    WITH leads AS (
        SELECT lead_id, max(stage_order) AS final_order, min(first_contact_time) AS contacted
        FROM raw_leads LEFT JOIN {sql.FUNNEL_STAGES} ON lower(trim(sales_stage, ' ')) = lower(stage)
        WHERE lead_id IS NOT NULL GROUP BY ALL
    )
    SELECT lead_id, stage, stage_order,
           coalesce(min(entry_date), min(contacted) FILTER (stage_order = 1)) AS entry_date
    FROM leads JOIN {sql.FUNNEL_STAGES} ON stage_order <= final_order
    LEFT JOIN {sql.STAGE_CHANGES} USING (lead_id, stage, stage_order)
    GROUP BY ALL
"""
