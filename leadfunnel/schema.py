"""Funnel domain constants and table schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampType,
)

# The main marketing channels.
SOURCES = ("Website Form", "Social Media", "Email Marketing", "Paid Ads", "Referral")

# Funnel stages 1 to 5. The event stream also reports lead creation as stage 0.
STAGES = (
    "Initial Contact",
    "Qualified Lead",
    "Sales Meeting",
    "Proposal Sent",
    "Deal Closed",
)
LEAD_GENERATED = "Lead Generated"

# Response-time buckets from fastest to slowest, and the inclusive upper bounds in hours of all but the last.
RESPONSE_BUCKETS = ("0–1 hr", "1–4 hrs", "4–24 hrs", "24+ hrs")
RESPONSE_EDGES = (1, 4, 24)

# Default thresholds: a response is fast up to FAST_HOURS and an outlier above OUTLIER_HOURS (30 days).
FAST_HOURS = 1
OUTLIER_HOURS = 720

# Allowed values of the `converted` column.
WON, LOST = "Yes", "No"

FIRST_STAGE, CLOSED_STAGE = STAGES[0], STAGES[-1]
GENERATED_ORDER = 0
FIRST_ORDER = 1
CLOSED_ORDER = len(STAGES)
STAGE_COLUMNS = tuple(stage.lower().replace(" ", "_") for stage in STAGES)

HOURS = DecimalType(6, 1)
MONEY = DecimalType(12, 0)
MONEY_TOTAL = DecimalType(22, 0)
DECIMAL_2DP = DecimalType(22, 2)
DECIMAL_1DP = DecimalType(18, 1)
DECIMAL_0DP = DecimalType(18, 0)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and constraints."""

    name: str
    types: Mapping[str, DataType]
    key: str | None = None
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def dataset(self) -> str:
        """The name of the table's file or subfolder in a data folder."""
        return f"{self.name}.parquet"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type.simpleString()}"
            for name, data_type in self.types.items()
        )


LEADS = TableSpec(
    name="sales_leads",
    types={
        "lead_id": StringType(),
        "lead_source": StringType(),
        "date_created": DateType(),
        "first_contact_time": DateType(),
        "response_hours": HOURS,
        "response_bucket": StringType(),
        "sales_stage": StringType(),
        "converted": StringType(),
        "deal_value": MONEY,
        "month": StringType(),
        "month_num": ByteType(),
    },
    key="lead_id",
    required=("lead_id", "lead_source", "date_created", "sales_stage", "converted"),
    max_lengths={
        "lead_id": 10,
        "lead_source": 50,
        "response_bucket": 30,
        "sales_stage": 30,
        "month": 15,
    },
    allowed_values={"converted": (WON, LOST)},
)

# history_id is nullable on input: missing values are generated during the load.
HISTORY = TableSpec(
    name="lead_stage_history",
    types={
        "history_id": LongType(),
        "lead_id": StringType(),
        "stage": StringType(),
        "stage_order": ByteType(),
        "entry_date": DateType(),
    },
    key="history_id",
    required=("lead_id", "stage", "stage_order", "entry_date"),
    max_lengths={"lead_id": 10, "stage": 30},
)

RAW_LEADS = TableSpec(
    name="raw_leads",
    types={
        "lead_id": StringType(),
        "lead_source": StringType(),
        "date_created": DateType(),
        "first_contact_time": DateType(),
        "response_hours": HOURS,
        "sales_stage": StringType(),
        "converted": StringType(),
        "deal_value": MONEY,
        "exported_at": TimestampType(),
    },
)

EVENTS = TableSpec(
    name="stage_events",
    types={
        "event_id": LongType(),
        "lead_id": StringType(),
        "lead_source": StringType(),
        "stage": StringType(),
        "event_time": TimestampType(),
        "received_at": TimestampType(),
    },
)

_LINE_TYPES = {
    "file_name": StringType(),
    "line_no": LongType(),
    "line_text": StringType(),
}
LEAD_CSV_LINES = TableSpec(name="lead_csv_lines", types=_LINE_TYPES)
HISTORY_CSV_LINES = TableSpec(name="history_csv_lines", types=_LINE_TYPES)

SPEND = TableSpec(
    name="marketing_spend",
    types={
        "spend_id": LongType(),
        "lead_source": StringType(),
        "spend_date": DateType(),
        "amount": DecimalType(12, 2),
    },
    key="spend_id",
)

LOSSES = TableSpec(
    name="lead_losses",
    types={
        "loss_id": LongType(),
        "lead_id": StringType(),
        "lost_date": DateType(),
        "reason": StringType(),
    },
    key="loss_id",
)

INPUT_TABLES = (
    LEADS,
    HISTORY,
    RAW_LEADS,
    EVENTS,
    LEAD_CSV_LINES,
    HISTORY_CSV_LINES,
    SPEND,
    LOSSES,
)
