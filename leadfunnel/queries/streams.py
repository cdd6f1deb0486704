"""Streaming jobs, each of which processes all available files of a table and then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.queries import sql_parts as sql
from leadfunnel.queries.views import VW_SOURCE_PERFORMANCE_SQL
from leadfunnel.schema import EVENTS, LEADS, RAW_LEADS
from leadfunnel.sources.scratch import create_scratch_folder
from leadfunnel.sources.tables import read_leads, stream_table
from leadfunnel.streaming.alerts import ResponseAlerts
from leadfunnel.streaming.feed import CurrentStage, HourlyLeadVolume, LiveFunnel
from leadfunnel.streaming.leads import CleanLeads, SourcePerformance


def stream_clean_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw leads as their exports arrive, and append the valid rows to a table exactly once."""
    job = CleanLeads(
        create_scratch_folder(spark, "stream"), known_leads=read_leads(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, RAW_LEADS))


STREAM_CLEAN_LEADS_SQL = f"""
    SELECT * EXCLUDE original FROM {sql.cleaned_leads_sql(medians_from="sales_leads")} WHERE {sql.IS_STORABLE}
"""


def stream_source_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-source performance table as leads arrive."""
    return SourcePerformance(create_scratch_folder(spark, "stream")).catch_up(
        stream_table(spark, data_dir, LEADS)
    )


STREAM_SOURCE_PERFORMANCE_SQL = VW_SOURCE_PERFORMANCE_SQL


def stream_funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain funnel drop-off metrics from lead generation to close, counting distinct leads per stage."""
    return LiveFunnel(create_scratch_folder(spark, "stream")).catch_up(
        stream_table(spark, data_dir, EVENTS)
    )


STREAM_FUNNEL_DROPOFF_SQL = f"""
    WITH reach AS (
        SELECT stage, stage_order, count(DISTINCT lead_id) AS leads_reached FROM {sql.STAGE_CHANGES} GROUP BY ALL
    )
    SELECT * EXCLUDE before FROM {sql.dropoff_sql("reach")}
"""


def stream_sla_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on leads not contacted within 60 minutes, and correct the alerts when late events arrive."""
    return ResponseAlerts(create_scratch_folder(spark, "stream")).catch_up(
        stream_table(spark, data_dir, EVENTS)
    )


STREAM_SLA_ALERTS_SQL = f"""
    WITH leads AS (
        SELECT lead_id, min(event_time) FILTER (stage = 'Lead Generated') AS generated_at,
               min(event_time) FILTER (stage = 'Initial Contact') AS contacted_at
        FROM {sql.STAGE_CHANGES} GROUP BY ALL
    )
    SELECT *, if(contacted_at IS NULL, 'uncontacted', 'late') AS status,
           date_sub('minute', generated_at, contacted_at) AS minutes_waited
    FROM leads
    WHERE coalesce(contacted_at, (SELECT max(event_time) FROM stage_events)) > generated_at + INTERVAL 1 HOUR
"""


def stream_hourly_lead_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new leads per source in hourly event-time windows."""
    return HourlyLeadVolume(create_scratch_folder(spark, "stream")).catch_up(
        stream_table(spark, data_dir, EVENTS)
    )


STREAM_HOURLY_LEAD_VOLUME_SQL = f"""
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start,
           {sql.title_case_sql("lead_source")} AS lead_source, count(DISTINCT lead_id) AS leads
    FROM {sql.STAGE_CHANGES} WHERE stage = 'Lead Generated' AND event_time IS NOT NULL GROUP BY 1, 2
"""


def stream_current_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each lead's current and furthest stage from the event stream, handling out-of-order events."""
    return CurrentStage(create_scratch_folder(spark, "stream")).catch_up(
        stream_table(spark, data_dir, EVENTS)
    )


STREAM_CURRENT_STAGE_SQL = f"""
    SELECT lead_id, last(stage ORDER BY event_time, stage_order) AS current_stage,
           max(event_time) AS last_event_time, arg_max(stage, stage_order) AS furthest_stage,
           if(bool_or(stage = 'Deal Closed'), 'Yes', 'No') AS converted
    FROM {sql.STAGE_CHANGES} WHERE event_time IS NOT NULL GROUP BY ALL
"""
