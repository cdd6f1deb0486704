"""Helpers for building small test tables. All leads, events and CSV lines built here are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from leadfunnel.schema import STAGES, TableSpec

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)


def day(offset: int) -> date:
    """Return the date `offset` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=offset)


def minute(offset: float) -> datetime:
    """Return the timestamp `offset` minutes after 2025-01-01 00:00 UTC."""
    return BASE_TIMESTAMP + timedelta(minutes=offset)


def lead(
    lead_id: str | None, source: str | None = "Referral", hours=2, value=None, **changes
) -> dict:
    """Build a stored or raw lead row, marked as converted if `value` is set. `changes` overrides any column."""
    date_created = changes.get("date_created", day(0))
    return {
        "lead_id": lead_id,
        "lead_source": source,
        "date_created": date_created,
        "first_contact_time": date_created,
        "response_hours": None if hours is None else Decimal(str(hours)),
        "response_bucket": "1–4 hrs",
        "sales_stage": "Initial Contact" if value is None else "Deal Closed",
        "converted": "No" if value is None else "Yes",
        "deal_value": None if value is None else Decimal(value),
        "month": date_created and date_created.strftime("%b %Y"),
        "month_num": date_created and date_created.month,
        "exported_at": BASE_TIMESTAMP,
    } | changes


def make_history_entries(*transitions: tuple) -> list[dict]:
    """Build history rows from (lead_id, stage_order, day_offset) tuples. An optional fourth item overrides the stage name."""
    return [
        {
            "history_id": history_id,
            "lead_id": lead_id,
            "stage": stage_override[0] if stage_override else STAGES[stage_order - 1],
            "stage_order": stage_order,
            "entry_date": day(day_offset),
        }
        for history_id, (
            lead_id,
            stage_order,
            day_offset,
            *stage_override,
        ) in enumerate(transitions, start=1)
    ]


def make_event(
    lead_id: str | None,
    stage: str | None,
    minutes: float | None,
    source: str | None = None,
) -> dict:
    """Build a feed event whose event time is `minutes` minutes after `BASE_TIMESTAMP`."""
    return {
        "event_id": 1,
        "lead_id": lead_id,
        "lead_source": source,
        "stage": stage,
        "event_time": None if minutes is None else minute(minutes),
        "received_at": BASE_TIMESTAMP,
    }


def to_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, to_arrow_type(data_type)) for name, data_type in spec.types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(spec, rows))


def add_file(
    data_dir: Path, spec: TableSpec, rows: Iterable[dict], age_in_days: int = 0
) -> None:
    """Atomically add a Parquet file to a table in `data_dir`, so a running stream never reads a partial file."""
    table_dir = data_dir / spec.dataset
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    temp_path = table_dir / f".{file_name}"
    mtime = (datetime.now() - timedelta(days=age_in_days)).timestamp()
    pq.write_table(to_arrow_table(spec, rows), temp_path)
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(table_dir / file_name)
