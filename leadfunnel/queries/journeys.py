"""Queries on how individual leads move through the funnel over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.operators import journeys
from leadfunnel.queries import sql_parts as sql
from leadfunnel.schema import LOSSES
from leadfunnel.sources.tables import read_history, read_leads, read_table

_PATH = "(PARTITION BY lead_id ORDER BY entry_date, stage_order, history_id)"
_STAYS = f"(SELECT *, lead(entry_date) OVER {_PATH} AS left_on FROM lead_stage_history)"


def time_in_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average days to advance from each stage and the number of leads that never advance."""
    return journeys.time_in_stage(read_history(spark, data_dir))


TIME_IN_STAGE_SQL = f"""
    WITH entered AS (
        SELECT lead_id, stage, stage_order, min(entry_date) AS entered FROM lead_stage_history GROUP BY ALL
    ),
    timed AS (
        SELECT *, (SELECT first(entry_date ORDER BY higher.stage_order, entry_date) - entered
                   FROM lead_stage_history higher
                   WHERE higher.lead_id = e.lead_id AND higher.stage_order > e.stage_order
                     AND e.stage_order < 5) AS days
        FROM entered e
    )
    SELECT stage, stage_order, count(*) AS leads_entered, count(days) AS leads_advanced,
           if(stage_order < 5, count(*) - count(days), 0) AS leads_stalled,
           {sql.mean("days")} AS avg_days_to_advance
    FROM timed GROUP BY 1, 2
"""


def stalled_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unconverted leads that have been idle in their current stage for more than 30 days, for follow-up."""
    return journeys.stalled_leads(
        read_leads(spark, data_dir), read_history(spark, data_dir)
    )


STALLED_LEADS_SQL = f"""
    SELECT lead_id, lead_source, stage AS current_stage, entry_date AS last_entry_date,
           ((SELECT max(entry_date) FROM lead_stage_history) - entry_date)::INT AS idle_days
    FROM sales_leads NATURAL JOIN {_STAYS}
    WHERE left_on IS NULL AND converted != 'Yes' AND idle_days > 30
      AND lead_id NOT IN (SELECT lead_id FROM lead_stage_history WHERE stage_order >= 5)
"""


def time_to_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lost leads by last stage and loss reason, with the days spent in that stage before the loss."""
    return journeys.time_to_dropoff(
        read_history(spark, data_dir), read_table(spark, data_dir, LOSSES)
    )


TIME_TO_DROPOFF_SQL = f"""
    WITH dropped AS (
        SELECT stage, stage_order, reason, lost_date - entry_date AS days
        FROM {_STAYS} JOIN lead_losses USING (lead_id)
        WHERE left_on IS NULL AND days >= 0
          AND lead_id NOT IN (SELECT lead_id FROM lead_stage_history WHERE stage_order >= 5)
        QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY lost_date, loss_id) = 1
    )
    SELECT stage, stage_order, reason, count(*) AS leads_dropped, {sql.mean("days")} AS avg_days,
           median(days)::DECIMAL(18, 1) AS median_days, max(days)::INT AS max_days
    FROM dropped GROUP BY ALL
"""


def daily_stage_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads in each stage at the end of each day."""
    return journeys.daily_stage_occupancy(read_history(spark, data_dir))


DAILY_STAGE_OCCUPANCY_SQL = f"""
    WITH stays AS (SELECT stage, entry_date, left_on, count(*) AS leads FROM {_STAYS} GROUP BY ALL)
    SELECT as_of_date, stage,
           sum(if(entry_date <= as_of_date AND (left_on > as_of_date) IS NOT FALSE, leads, 0))::BIGINT
               AS leads_at_stage
    FROM (SELECT *, unnest((SELECT list(DISTINCT entry_date) FROM stays)) AS as_of_date FROM stays)
    GROUP BY ALL
"""


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and average duration of each stage transition, including skipped stages and backward moves."""
    return journeys.stage_transitions(read_history(spark, data_dir))


STAGE_TRANSITIONS_SQL = f"""
    WITH arrivals AS (FROM lead_stage_history QUALIFY stage IS DISTINCT FROM lag(stage) OVER {_PATH}),
    steps AS (
        SELECT lead_id, stage AS from_stage, lead(stage) OVER {_PATH} AS to_stage,
               lead(entry_date) OVER {_PATH} - entry_date AS days
        FROM arrivals
    )
    SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT lead_id) AS leads,
           {sql.mean("days")} AS avg_days
    FROM steps WHERE to_stage IS NOT NULL GROUP BY ALL
"""
