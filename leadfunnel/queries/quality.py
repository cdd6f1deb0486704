"""Data-quality checks on the raw export and the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.operators import quality
from leadfunnel.plans.validate import Period, validate
from leadfunnel.queries import sql_parts as sql
from leadfunnel.schema import SOURCES, STAGES
from leadfunnel.sources.scratch import create_scratch_folder
from leadfunnel.sources.tables import read_history, read_leads, read_raw_leads

REPORTING_PERIOD = (date(2024, 1, 1), date(2024, 12, 31))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the lead table's not-null, length and allowed-value constraints in the raw export."""
    return quality.constraint_violations(read_raw_leads(spark, data_dir))


CONSTRAINT_VIOLATIONS_SQL = """
    SELECT lead_id, column_name, rule
    FROM raw_leads, LATERAL (VALUES
        ('lead_id', 'not_null', lead_id IS NULL),
        ('lead_source', 'not_null', lead_source IS NULL),
        ('date_created', 'not_null', date_created IS NULL),
        ('sales_stage', 'not_null', sales_stage IS NULL),
        ('converted', 'not_null', converted IS NULL),
        ('lead_id', 'max_length', length(lead_id) > 10),
        ('lead_source', 'max_length', length(lead_source) > 50),
        ('sales_stage', 'max_length', length(sales_stage) > 30),
        ('converted', 'enum', converted NOT IN ('Yes', 'No'))
    ) rules(column_name, rule, broken)
    WHERE broken
"""


def duplicate_lead_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lead IDs in the raw export, which would violate the primary key."""
    return quality.duplicate_lead_ids(read_raw_leads(spark, data_dir))


DUPLICATE_LEAD_IDS_SQL = "SELECT lead_id, count(*) AS duplicates FROM raw_leads GROUP BY ALL HAVING duplicates > 1"


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each audited column of the lead table."""
    return quality.null_audit(read_leads(spark, data_dir))


NULL_AUDIT_SQL = r"""
    SELECT * RENAME (null_converted AS nullconverted)
    FROM (SELECT nullif(count(*), 0) - count(COLUMNS(* EXCLUDE response_bucket)) AS "null_\0" FROM sales_leads)
"""


def distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lead sources, to spot inconsistent spellings."""
    return quality.distinct_values(read_leads(spark, data_dir), "lead_source")


DISTINCT_SOURCES_SQL = "SELECT DISTINCT lead_source FROM sales_leads"


def distinct_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct final stages, to spot inconsistent spellings."""
    return quality.distinct_values(read_leads(spark, data_dir), "sales_stage")


DISTINCT_STAGES_SQL = "SELECT DISTINCT sales_stage FROM sales_leads"


def distinct_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct conversion flags, to spot inconsistent spellings."""
    return quality.distinct_values(read_leads(spark, data_dir), "converted")


DISTINCT_CONVERTED_SQL = "SELECT DISTINCT converted FROM sales_leads"


def distinct_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct response buckets, to spot inconsistent spellings."""
    return quality.distinct_values(read_leads(spark, data_dir), "response_bucket")


DISTINCT_BUCKETS_SQL = "SELECT DISTINCT response_bucket FROM sales_leads"


def deal_value_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads with a deal value by conversion flag, to check that only converted leads have one."""
    return quality.deal_value_coverage(read_leads(spark, data_dir))


DEAL_VALUE_COVERAGE_SQL = """
    SELECT converted, count(*) AS leads,
           if(count(deal_value) = 0, NULL, count(*) FILTER (deal_value > 0)) AS has_deal_value
    FROM sales_leads GROUP BY ALL
"""


def response_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads whose first response took more than 30 days."""
    return quality.response_outliers(read_leads(spark, data_dir))


RESPONSE_OUTLIERS_SQL = """
    SELECT lead_id, lead_source, response_hours AS over_30_days_response
    FROM sales_leads WHERE over_30_days_response > 720
"""


def lead_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest lead creation dates, to confirm the reporting period."""
    return quality.lead_date_range(read_leads(spark, data_dir))


LEAD_DATE_RANGE_SQL = "SELECT min(date_created) AS earliest_lead, max(date_created) AS latest_lead FROM sales_leads"


def derived_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored response bucket and month values that differ from their recomputed values."""
    return quality.derived_column_audit(read_leads(spark, data_dir))


DERIVED_COLUMN_AUDIT_SQL = f"""
    SELECT lead_id, derived.*
    FROM sales_leads, LATERAL (VALUES
        ('response_bucket', response_bucket, {sql.response_bucket_sql("response_hours")}),
        ('month', month, strftime(date_created, '%b %Y')),
        ('month_num', month_num::TEXT, month(date_created)::TEXT)
    ) derived(column_name, stored_value, expected_value)
    WHERE stored_value IS DISTINCT FROM expected_value
"""


def orphan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history entries with no matching lead."""
    return quality.orphan_history(
        read_history(spark, data_dir), read_leads(spark, data_dir)
    )


ORPHAN_HISTORY_SQL = "FROM lead_stage_history ANTI JOIN sales_leads USING (lead_id)"


def funnel_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no stage is reached by more leads than the previous stage."""
    return quality.funnel_monotonicity(read_history(spark, data_dir))


FUNNEL_MONOTONICITY_SQL = f"""
    SELECT stage, stage_order, leads_reached, before AS prev_stage_leads, leads_dropped >= 0 AS is_valid
    FROM {sql.DROPOFF}
"""


def stage_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history entries dated earlier than the lead's previous stage."""
    return quality.stage_date_violations(read_history(spark, data_dir))


STAGE_DATE_VIOLATIONS_SQL = """
    SELECT * EXCLUDE history_id,
           lag(entry_date) OVER (PARTITION BY lead_id ORDER BY stage_order, entry_date, history_id)
               AS prev_entry_date
    FROM lead_stage_history QUALIFY entry_date < prev_entry_date
"""


def final_stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads whose final stage or conversion flag is inconsistent with their stage history."""
    return quality.final_stage_reconciliation(
        read_leads(spark, data_dir), read_history(spark, data_dir)
    )


FINAL_STAGE_RECONCILIATION_SQL = """
    WITH furthest AS (
        SELECT lead_id, last(stage ORDER BY stage_order, stage) AS history_stage
        FROM lead_stage_history WHERE stage_order BETWEEN 1 AND 5 GROUP BY ALL
    )
    SELECT lead_id, problem, sales_stage, converted, history_stage
    FROM (FROM sales_leads LEFT JOIN furthest USING (lead_id)), LATERAL (VALUES
        ('no_history', history_stage IS NULL),
        ('stage_mismatch', sales_stage != history_stage),
        ('outcome_mismatch', (converted = 'Yes') != (history_stage = 'Deal Closed'))
    ) problems(problem, present)
    WHERE present
"""


def validation_report(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Run all integrity checks on the lead and history tables, save the findings and report pass/fail per check."""
    leads_df = read_leads(spark, data_dir)
    history_df = read_history(spark, data_dir)
    return validate(
        leads_df, history_df, create_scratch_folder(spark, "validation"), period
    )


VALIDATION_REPORT_SQL = f"""
    WITH counts AS (
        SELECT (SELECT count(*) FROM (SELECT 1 FROM sales_leads GROUP BY lead_id HAVING count(*) > 1))
                   AS duplicate_lead_ids,
               count(*) - (SELECT count(*) FROM sales_leads
                           WHERE COLUMNS(* EXCLUDE (deal_value, response_bucket)) IS NOT NULL) AS missing_values,
               count(*) FILTER (lead_source NOT IN {SOURCES}) AS unknown_source,
               count(*) FILTER (sales_stage NOT IN {STAGES}) AS unknown_stage,
               count(*) FILTER (deal_value > 0 AND converted != 'Yes') AS value_without_conversion,
               count(*) FILTER (converted = 'Yes' AND (deal_value > 0) IS NOT TRUE) AS conversion_without_value,
               count(*) FILTER (response_hours > 720) AS response_outliers,
               count(*) FILTER (year(date_created) != 2024) AS outside_period,
               (SELECT count(*) FROM ({ORPHAN_HISTORY_SQL})) AS orphan_history,
               (SELECT count(*) FROM ({FUNNEL_MONOTONICITY_SQL}) WHERE NOT is_valid) AS funnel_monotonicity,
               (SELECT count(*) FROM ({STAGE_DATE_VIOLATIONS_SQL})) AS stage_date_violations
        FROM sales_leads
    )
    SELECT *, findings = 0 AS passed FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE findings)
"""
