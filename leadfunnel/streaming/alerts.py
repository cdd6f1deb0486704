"""Alerts for leads that breach the response SLA, corrected as late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.concurrency import run_concurrently
from leadfunnel.functions.stages import parse_stage
from leadfunnel.operators.joins import shuffle_join_by_lead
from leadfunnel.schema import FAST_HOURS, FIRST_ORDER, GENERATED_ORDER
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.versioned import VersionedTable
from leadfunnel.streaming.job import StreamJob

_MICROS_PER_MINUTE = 60_000_000
_LEAD_SCHEMA = "lead_id STRING, generated_at TIMESTAMP, contacted_at TIMESTAMP"


class ResponseAlerts(StreamJob):
    """Maintain one alert per lead whose first contact was 'late' or that is still 'uncontacted' past its deadline.

    Deadlines are checked against the maximum event time seen. A lead can become overdue without receiving a new
    event, so uncontacted leads still within their deadline are stored in `waiting` and re-evaluated in every
    micro-batch. That table covers only the response window, so per-batch work doesn't grow with the event history.
    """

    def __init__(self, output: Folder, minutes_allowed: int = 60 * FAST_HOURS):
        super().__init__(output)
        self.minutes_allowed = minutes_allowed
        self.waiting = VersionedTable(output.child("waiting"), _LEAD_SCHEMA)
        self.alerts = VersionedTable(
            output.child("alerts"),
            f"{_LEAD_SCHEMA}, status STRING, minutes_waited BIGINT",
            ["lead_id"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate each lead's first generation and contact times. A null `lead_id` row tracks the max event time."""
        is_relevant_event = (
            f"lead_id IS NOT NULL AND stage_order IN ({GENERATED_ORDER}, {FIRST_ORDER})"
        )
        return (
            stream_df.filter(F.isnotnull("event_time"))
            .withColumn("stage_order", parse_stage(F.col("stage")))
            .withColumn(
                "lead_id",
                F.expr(
                    f"explode(if({is_relevant_event}, array(lead_id, NULL), array(NULL)))"
                ),
            )
            .groupBy("lead_id")
            .agg(
                F.expr(
                    f"min(if(stage_order = {GENERATED_ORDER}, event_time, NULL)) AS generated_at"
                ),
                F.expr(
                    f"min(if(stage_order = {FIRST_ORDER}, event_time, NULL)) AS contacted_at"
                ),
                F.expr("max(event_time) AS latest_event"),
            )
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            status_df = self._assess(batch_df, self.waiting.read(batch_id - 1))
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.alerts.upsert(
                    status_df, batch_id, delete_where="status IS NULL"
                ),
                lambda: self.waiting.replace(
                    status_df.filter("status IS NULL AND contacted_at IS NULL"),
                    batch_id,
                ),
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _assess(self, batch_df: DataFrame, waiting_df: DataFrame) -> DataFrame:
        """Return the updated and waiting leads with a `status` that is null unless the SLA is breached."""
        max_event_micros = batch_df.selectExpr(
            "max(unix_micros(latest_event))"
        ).first()[0]
        updated_df = batch_df.dropna(subset=["lead_id", "generated_at"]).select(
            *waiting_df.columns
        )
        wait_micros = F.coalesce(
            F.unix_micros("contacted_at"), F.lit(max_event_micros)
        ) - F.unix_micros("generated_at")
        is_overdue = f"waited > {self.minutes_allowed * _MICROS_PER_MINUTE}"
        return (
            updated_df.union(shuffle_join_by_lead(waiting_df, updated_df, "left_anti"))
            .withColumn("waited", wait_micros)
            .selectExpr(
                *waiting_df.columns,
                f"if({is_overdue}, if(contacted_at IS NULL, 'uncontacted', 'late'), NULL) AS status",
                f"if(contacted_at IS NULL, NULL, waited DIV {_MICROS_PER_MINUTE}) AS minutes_waited",
            )
        )
