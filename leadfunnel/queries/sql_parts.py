"""DuckDB SQL fragments shared by the reference SQL that accompanies the queries."""

from __future__ import annotations

from leadfunnel.schema import LEAD_GENERATED, LEADS, STAGES


def rounded_ratio_sql(
    numerator: str, denominator: str, precision: int = 18, scale: int = 1
) -> str:
    """Build SQL for a ratio rounded half away from zero. Uses integer arithmetic because DuckDB divides in doubles."""
    dividend = f"(({numerator})::DECIMAL(36, 1) * 10)::HUGEINT * {10**scale}"
    divisor = f"nullif(({denominator})::HUGEINT * 10, 0)"
    unscaled_value = f"sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(({unscaled_value})::DECIMAL(36, 0) * {10**-scale})::DECIMAL({precision}, {scale})"


def mean(expr: str, precision: int = 18, scale: int = 1) -> str:
    """Build SQL for the rounded mean of the non-null values of `expr`."""
    return rounded_ratio_sql(f"sum({expr})", f"count({expr})", precision, scale)


def title_case_sql(expr: str) -> str:
    """Build SQL that trims and title-cases a string, returning null if it is blank."""
    words = f"string_split(nullif(trim({expr}, ' '), ''), ' ')"
    return (
        f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], ' ')"
    )


def response_bucket_sql(hours: str) -> str:
    """Build SQL that maps a response time in hours to its bucket label."""
    return f"""CASE WHEN {hours} > 24 THEN '24+ hrs' WHEN {hours} > 4 THEN '4–24 hrs'
                    WHEN {hours} > 1 THEN '1–4 hrs' WHEN {hours} <= 1 THEN '0–1 hr' END"""


def dropoff_sql(stage_counts: str, segment: str = "true") -> str:
    """Build a subquery that adds the previous stage's count, leads dropped and drop-off rate to `stage_counts`."""
    return f"""(
        SELECT *, coalesce(before - leads_reached, 0) AS leads_dropped,
               {rounded_ratio_sql("100 * (before - leads_reached)", "before")} AS drop_off_rate_pct
        FROM (SELECT *, lag(leads_reached) OVER (PARTITION BY {segment} ORDER BY stage_order, stage) AS before
              FROM {stage_counts}))"""


def cleaned_leads_sql(medians_from: str) -> str:
    """Build a subquery of cleaned raw leads, including `exported_at` and the `original` row.

    Missing response times are imputed with the per-source medians of the `medians_from` table.
    """
    return f"""(
        SELECT lead_id, lead_source, date_created,
               coalesce(first_contact_time, date_created + floor(hours / 24)::INT) AS first_contact_time,
               hours AS response_hours, {response_bucket_sql("hours")} AS response_bucket, sales_stage, converted,
               if(deal_value > 0, deal_value, NULL) AS deal_value, {MONTH_COLUMNS}, exported_at, original
        FROM (SELECT *, coalesce(response_hours, median_hours) AS hours
              FROM {STANDARDIZED}
              LEFT JOIN (SELECT lead_source, {MEDIAN_HOURS} AS median_hours FROM {medians_from} GROUP BY ALL)
              USING (lead_source)))"""


LEAD_COLUMNS = ", ".join(LEADS.columns)
WINS = "count(*) FILTER (converted = 'Yes')"
CONVERSION_RATE = rounded_ratio_sql(f"100 * {WINS}", "count(*)")
REVENUE = "sum(deal_value)::DECIMAL(22, 0)"
REVENUE_OR_ZERO = "coalesce(sum(deal_value), 0)::DECIMAL(22, 0)"
MEAN_HOURS = mean("response_hours", 6, 1)
MEAN_WON_DEAL = mean("if(converted = 'Yes', deal_value, NULL)", 12, 0)
MEDIAN_HOURS = rounded_ratio_sql(
    "(2 * median((response_hours * 10)::BIGINT))::BIGINT", "20", 6, 1
)
MONTH_COLUMNS = "strftime(date_created, '%b %Y') AS month, month(date_created)::TINYINT AS month_num"
QUARTER = "'Q' || ceil(month_num / 3)::INT"
SPEED_LABEL = "if(response_hours <= 1, 'Fast (≤1hr)', 'Slow (>1hr)')"

FEED_STAGES = f"""(SELECT unnest({[LEAD_GENERATED, *STAGES]}) AS stage,
                          unnest(range({len(STAGES) + 1}))::TINYINT AS stage_order)"""
FUNNEL_STAGES = f"(FROM {FEED_STAGES} WHERE stage_order > 0)"
REACH = "(SELECT stage, stage_order, count(DISTINCT lead_id) AS leads_reached FROM lead_stage_history GROUP BY ALL)"
DROPOFF = dropoff_sql(REACH)

# Events with a non-null lead ID and a known stage, with the stage name normalized and the UTC date added.
STAGE_CHANGES = f"""(
    SELECT lead_id, lead_source, known.*, event_time, timezone('UTC', event_time)::DATE AS entry_date
    FROM stage_events JOIN {FEED_STAGES} known ON lower(trim(stage_events.stage, ' ')) = lower(known.stage)
    WHERE lead_id IS NOT NULL)"""

STANDARDIZED = f"""(
    SELECT * REPLACE ({title_case_sql("lead_source")} AS lead_source, {title_case_sql("sales_stage")} AS sales_stage),
           raw_leads AS original
    FROM raw_leads)"""
CLEANED = cleaned_leads_sql(medians_from=STANDARDIZED)
IS_STORABLE = """length(lead_id) <= 10 AND length(lead_source) <= 50 AND length(sales_stage) <= 30
              AND date_created IS NOT NULL AND converted IN ('Yes', 'No')"""
_LATEST_FIRST_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in ["exported_at", *LEADS.columns]
)
LATEST_EXPORT = f"""(
    SELECT {LEAD_COLUMNS} FROM {CLEANED} WHERE {IS_STORABLE}
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY {_LATEST_FIRST_ORDER}) = 1)"""
