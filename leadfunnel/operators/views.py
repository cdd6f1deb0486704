"""The six reporting views used by the dashboard.

They are defined in SQL so they can be stored in a catalog. A SQL view is not materialized, is resolved on
every read, and can be queried from sessions that don't have this library.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadfunnel.functions.dates import QUARTER_EXPR
from leadfunnel.functions.labels import segment_speed_labels
from leadfunnel.operators.funnel import DROP_OFF_RATE, LEADS_DROPPED, REACH_QUERY
from leadfunnel.operators.totals import (
    CONVERSION_RATE,
    MEAN_HOURS,
    MEAN_WON_DEAL,
    REVENUE_OR_ZERO,
    build_totals_query,
)
from leadfunnel.schema import (
    CLOSED_STAGE,
    FAST_HOURS,
    FIRST_STAGE,
    RESPONSE_BUCKETS,
    WON,
)
from leadfunnel.session import run_templated_sql

# FULL_DATA generates duplicate rows in batches of _BATCH_SIZE and spreads a skewed lead's batches over _NUM_BUCKETS tasks.
_BATCH_SIZE = 64
_NUM_BUCKETS = 128


@dataclass(frozen=True)
class View:
    """A named query template over `{leads}` and `{history}`, with a SQL aggregate that counts the leads it covers."""

    name: str
    query: str
    lead_total: str

    def sql(self, leads_table: str, history_table: str) -> str:
        """Render the view's query with the given table names."""
        return self.query.format(leads=leads_table, history=history_table)

    def over(self, **tables: DataFrame) -> DataFrame:
        """Run the view's query on the DataFrames passed as `leads`, `history` or both."""
        return run_templated_sql(self.sql("{leads}", "{history}"), **tables)


SOURCE_PERFORMANCE = View(
    "vw_source_performance",
    f"""
    SELECT lead_source, n_leads AS total_leads, n_won AS converted_leads,
           {CONVERSION_RATE} AS conversion_rate_pct, {MEAN_WON_DEAL} AS avg_deal_value,
           {REVENUE_OR_ZERO} AS total_revenue, {MEAN_HOURS} AS avg_response_hours
    FROM ({build_totals_query("{leads}", "lead_source")})
    """,
    lead_total="sum(total_leads)",
)

MONTHLY_TREND = View(
    "vw_monthly_trend",
    f"""
    SELECT month_num, month AS month_label, n_leads AS total_leads, n_won AS conversions,
           {CONVERSION_RATE} AS conversion_rate_pct, {REVENUE_OR_ZERO} AS monthly_revenue
    FROM ({build_totals_query("{leads}", "month_num", "month")})
    """,
    lead_total="sum(total_leads)",
)

FUNNEL = View("vw_funnel", REACH_QUERY, lead_total="sum(leads_reached)")

# Charts need a value in every row, so the first stage's drop-off rate is 0 here rather than null as in the report.
DROPOFF = View(
    "vw_dropoff",
    f"""
    SELECT * EXCEPT (prev_stage_leads), {LEADS_DROPPED} AS leads_dropped,
           coalesce({DROP_OFF_RATE}, 0) AS drop_off_rate_pct
    FROM (SELECT *, lag(leads_reached) OVER funnel AS prev_stage_leads
          FROM ({REACH_QUERY})
          WINDOW funnel AS (ORDER BY stage_order, stage))
    ORDER BY stage_order, stage
    """,
    lead_total="sum(leads_reached)",
)

# bucket_order sorts the buckets from fastest to slowest, and is 0 for a null or unknown bucket.
RESPONSE_TIME = View(
    "vw_response_time",
    f"""
    SELECT response_bucket,
           int(coalesce(array_position(array{RESPONSE_BUCKETS}, response_bucket), 0)) AS bucket_order,
           n_leads AS total_leads, n_won AS converted, {CONVERSION_RATE} AS conversion_rate_pct
    FROM ({build_totals_query("{leads}", "response_bucket")})
    """,
    lead_total="sum(total_leads)",
)

# Each lead has one row per (first-stage entry, closed-stage entry) pair. To avoid skew, entries are counted per date
# before pairing, and duplicate rows are exploded last. One join produces every lead's first batch. A second handles
# only pairs with additional batches (`busy`) and distributes those batches round-robin over salt buckets (`hand`),
# one per task. It is also an outer join so that it can reuse the leads shuffle, and uses a hash join to avoid a sort.
FULL_DATA = View(
    "vw_full_data",
    f"""
    WITH days AS (
        SELECT lead_id, entry_date, count_if(stage = '{FIRST_STAGE}') AS starts, count(*) - starts AS closes
        FROM {{history}} WHERE stage = '{FIRST_STAGE}' OR stage = '{CLOSED_STAGE}' GROUP BY lead_id, entry_date
    ),
    per_lead AS (
        SELECT lead_id, collect_list(struct(entry_date, starts)) FILTER (WHERE starts > 0) AS start_days,
               collect_list(struct(entry_date, closes)) FILTER (WHERE closes > 0) AS close_days
        FROM (SELECT /*+ REPARTITION(lead_id) */ * FROM days) GROUP BY lead_id
    ),
    pairings AS (
        SELECT lead_id, funnel_start_date, close_date, coalesce(starts, 1) * coalesce(closes, 1) AS copies,
               (copies - 1) DIV {_BATCH_SIZE} AS last_batch
        FROM per_lead
        LATERAL VIEW OUTER inline(start_days) AS funnel_start_date, starts
        LATERAL VIEW OUTER inline(close_days) AS close_date, closes
    ),
    busy AS (SELECT * FROM pairings WHERE last_batch > 0),
    hands AS (
        SELECT /*+ SHUFFLE_HASH(busy), REPARTITION({_NUM_BUCKETS}) */ *,
               explode(sequence(1, if(last_batch > {_NUM_BUCKETS}, {_NUM_BUCKETS}, last_batch))) AS hand
        FROM {{leads}} LEFT JOIN busy USING (lead_id)
    ),
    batches AS (
        SELECT /*+ MERGE(pairings) */ *, 0 AS batch FROM {{leads}} LEFT JOIN pairings USING (lead_id)
        UNION ALL
        SELECT * EXCEPT (hand), explode(sequence(hand, last_batch, {_NUM_BUCKETS})) FROM hands
    )
    SELECT lead_id, lead_source, date_created, first_contact_time, response_hours, response_bucket,
           sales_stage, converted, int(converted <=> '{WON}') AS converted_flag, deal_value, month, month_num,
           {QUARTER_EXPR} AS quarter,
           if(response_hours <= {FAST_HOURS}, '{segment_speed_labels()[0]}', '{segment_speed_labels()[1]}') AS response_speed,
           funnel_start_date, close_date, datediff(close_date, funnel_start_date) AS days_to_close
    FROM batches
    LATERAL VIEW explode(array_repeat(0, int(least(nvl(copies, 1) - batch * {_BATCH_SIZE}, {_BATCH_SIZE})))) copy
    """,
    lead_total="count(DISTINCT lead_id)",
)

ALL_VIEWS = (
    SOURCE_PERFORMANCE,
    MONTHLY_TREND,
    FUNNEL,
    DROPOFF,
    RESPONSE_TIME,
    FULL_DATA,
)
