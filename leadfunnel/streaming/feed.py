"""Streaming jobs over stage change events. Duplicate, late and out-of-order events don't affect the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.dates import truncate_to_utc_hour
from leadfunnel.functions.labels import standard_spelling
from leadfunnel.functions.stages import parse_stage, stage_name
from leadfunnel.operators.funnel import sort_by_funnel_order, with_dropoff
from leadfunnel.schema import CLOSED_ORDER, GENERATED_ORDER, LOST, SOURCES, WON
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.versioned import VersionedTable
from leadfunnel.streaming.job import StreamJob, deduplicate_stream


class LiveFunnel(StreamJob):
    """Maintain funnel drop-off from lead generation to close, counting each lead once per stage."""

    _SCHEMA = """stage STRING, stage_order TINYINT, leads_reached BIGINT, leads_dropped BIGINT,
        drop_off_rate_pct DECIMAL(18, 1)"""

    def __init__(self, output: Folder):
        super().__init__(output)
        self.table = VersionedTable(output.child("funnel"), self._SCHEMA)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            _extract_stage_changes(stream_df), ["lead_id", "stage_order"]
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_counts_df = self.table.read(batch_id - 1).select(
            "stage_order", "leads_reached"
        )
        stage_counts_df = (
            previous_counts_df.union(batch_df.selectExpr("stage_order", "1"))
            .groupBy("stage_order")
            .agg(F.sum("leads_reached").alias("leads_reached"))
            .withColumn("stage", stage_name(F.col("stage_order")))
        )
        self.table.replace(with_dropoff(stage_counts_df), batch_id)

    def result(self) -> DataFrame:
        return sort_by_funnel_order(self.table.read())


class HourlyLeadVolume(StreamJob):
    """Count distinct leads generated per UTC hour and source. Each micro-batch upserts only the affected hours."""

    _KEY = ("hour_start", "lead_source")

    def __init__(self, output: Folder):
        super().__init__(output)
        schema = "hour_start TIMESTAMP, lead_source STRING, leads BIGINT"
        self.table = VersionedTable(output.child("hourly_leads"), schema, self._KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        generated_df = _extract_stage_changes(stream_df).filter(
            f"stage_order = {GENERATED_ORDER} AND event_time IS NOT NULL"
        )
        key_columns = {
            "hour_start": truncate_to_utc_hour(F.col("event_time")),
            "lead_source": standard_spelling(F.col("lead_source"), SOURCES),
        }
        deduplicated_df = deduplicate_stream(
            generated_df.withColumns(key_columns), [*self._KEY, "lead_id"]
        )
        return deduplicated_df.groupBy(*self._KEY).agg(F.count("*").alias("leads"))

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentStage(StreamJob):
    """Track each lead's current stage, which can move backward, and the furthest stage it has reached."""

    _SCHEMA = """lead_id STRING, current_stage STRING, last_event_time TIMESTAMP, furthest_stage STRING,
        converted STRING"""

    def __init__(self, output: Folder):
        super().__init__(output)
        self.table = VersionedTable(
            output.child("current_stage"), self._SCHEMA, ["lead_id"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            _extract_stage_changes(stream_df)
            .filter(F.isnotnull("event_time"))
            .groupBy("lead_id")
            .agg(
                F.max(F.struct("event_time", "stage_order")).alias("latest"),
                F.max("stage_order").alias("furthest"),
            )
            .select(
                "lead_id",
                stage_name(F.col("latest.stage_order")).alias("current_stage"),
                F.col("latest.event_time").alias("last_event_time"),
                stage_name(F.col("furthest")).alias("furthest_stage"),
                F.when(F.col("furthest") == CLOSED_ORDER, WON)
                .otherwise(LOST)
                .alias("converted"),
            )
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def _extract_stage_changes(events_df: DataFrame) -> DataFrame:
    """Add `stage_order` and drop events with a null `lead_id` or an unrecognized stage."""
    return events_df.withColumn("stage_order", parse_stage(F.col("stage"))).dropna(
        subset=["lead_id", "stage_order"]
    )
