"""Streaming jobs over incoming lead files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadfunnel.concurrency import run_concurrently
from leadfunnel.operators.cleaning import (
    filter_accepted,
    clean_leads,
    compute_median_response_hours,
    filter_rejected,
    with_rejection_reason,
)
from leadfunnel.operators.joins import LookupTable
from leadfunnel.operators.views import SOURCE_PERFORMANCE
from leadfunnel.schema import LEADS
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.versioned import VersionedTable
from leadfunnel.streaming.job import StreamJob


class CleanLeads(StreamJob):
    """Clean raw exports as they arrive, appending valid rows to `leads` and rejected rows to `quarantine`.

    An unbounded stream has no fixed median, so missing response times are imputed from `known_leads`. The medians
    are persisted on the first run so that a row is cleaned the same way regardless of when it arrives.
    """

    def __init__(self, output: Folder, known_leads: DataFrame):
        super().__init__(output)
        schema = f"{LEADS.ddl}, exported_at TIMESTAMP"
        self.leads = VersionedTable(output.child("cleaned_leads"), schema)
        self.quarantine = VersionedTable(
            output.child("quarantine"), f"{schema}, reason STRING"
        )
        medians_df = output.write_once(
            "median_hours", lambda: compute_median_response_hours(known_leads)
        )
        self._medians = LookupTable(medians_df, "lead_source")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = with_rejection_reason(clean_leads(batch_df, self._medians))
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.leads.append(filter_accepted(validated_df), batch_id),
            lambda: self.quarantine.append(filter_rejected(validated_df), batch_id),
        )

    def result(self) -> DataFrame:
        return self.leads.read()


class SourcePerformance(StreamJob):
    """Materialize `vw_source_performance` and update it incrementally as new leads arrive."""

    _SCHEMA = """lead_source STRING, total_leads BIGINT, converted_leads BIGINT,
        conversion_rate_pct DECIMAL(18, 1), avg_deal_value DECIMAL(12, 0), total_revenue DECIMAL(22, 0),
        avg_response_hours DECIMAL(6, 1)"""

    def __init__(self, output: Folder):
        super().__init__(output)
        self.table = VersionedTable(
            output.child("source_performance"), self._SCHEMA, ["lead_source"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return SOURCE_PERFORMANCE.over(leads=stream_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
