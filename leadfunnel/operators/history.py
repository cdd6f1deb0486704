"""Building the stage history and assigning its ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.dates import utc_date
from leadfunnel.functions.stages import parse_stage, stage_name
from leadfunnel.operators.joins import shuffle_join_by_lead
from leadfunnel.operators.ranking import with_row_numbers
from leadfunnel.schema import CLOSED_ORDER, FIRST_ORDER
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import work_folder

ENTRY_ORDER = ("lead_id", "stage_order", "entry_date")


def assign_history_ids(history: DataFrame, output: Folder) -> DataFrame:
    """Write the history as `numbered_history`, with a `new_history_id` from 1 to N.

    Ids are ordered by lead, stage, date and old id, so they don't depend on the input's order or partitioning.
    """
    with work_folder(output.spark) as work_dir:
        numbered = with_row_numbers(
            history, [*ENTRY_ORDER, "history_id"], "new_history_id", work=work_dir
        )
        return output.write("numbered_history", numbered)


def extract_stage_entries(events: DataFrame) -> DataFrame:
    """Return the lead id, stage number and UTC date of every timestamped feed event for a funnel stage."""
    return (
        events.dropna(subset=["lead_id", "event_time"])
        .select(
            "lead_id",
            parse_stage(F.col("stage")).alias("stage_order"),
            utc_date(F.col("event_time")).alias("entry_date"),
        )
        .filter(f"stage_order >= {FIRST_ORDER}")
    )


def with_stage_names(entries: DataFrame) -> DataFrame:
    """Derive stage names from stage numbers and select the history table's columns in order, except `history_id`."""
    return entries.select(
        "lead_id",
        stage_name(F.col("stage_order")).alias("stage"),
        "stage_order",
        "entry_date",
    )


def build_stage_history(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Explode each lead's highest final stage into one row per stage reached, for use in funnel counts.

    A stage's entry date comes from the lead's earliest event for it. Without an event, the first stage falls back
    to the earliest contact date and later stages get null: a final stage doesn't show when the others were reached.
    """
    final_stages = (
        leads.filter(F.isnotnull("lead_id"))
        .groupBy("lead_id")
        .agg(
            F.max(parse_stage(F.col("sales_stage"))).alias("final_order"),
            F.min("first_contact_time").alias("first_contact"),
        )
        .filter(f"final_order >= {FIRST_ORDER}")
    )
    min_date_exprs = (
        f"min(if(stage_order = {n}, entry_date, NULL))"
        for n in range(FIRST_ORDER, CLOSED_ORDER + 1)
    )
    event_dates = (
        extract_stage_entries(events)
        .groupBy("lead_id")
        .agg(F.expr(f"array({', '.join(min_date_exprs)}) AS dates"))
    )
    contact_date = f"if(stage_order = {FIRST_ORDER}, first_contact, NULL)"
    return with_stage_names(
        shuffle_join_by_lead(final_stages, event_dates, "left")
        .withColumn(
            "stage_order", F.expr(f"explode(sequence({FIRST_ORDER}Y, final_order))")
        )
        .withColumn(
            "entry_date",
            F.expr(f"coalesce(get(dates, stage_order - 1), {contact_date})"),
        )
    )


def find_unrecorded_entries(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct feed entries that have no history row with the same lead, stage and date.

    A union and aggregation replaces the anti join, so duplicates are removed before the shuffle. History older
    than the feed's earliest date can't match and is filtered out in the scan.
    """
    min_event_date = events.select(utc_date(F.min("event_time"))).first()[0]
    incoming = extract_stage_entries(events).withColumn("recorded", F.lit(False))
    existing = (
        history.filter(F.col("entry_date") >= F.lit(min_event_date))
        .withColumn("stage_order", parse_stage(F.col("stage")))
        .filter(F.col("stage") == stage_name(F.col("stage_order")))
        .select(*ENTRY_ORDER, F.lit(True).alias("recorded"))
    )
    return with_stage_names(
        incoming.unionByName(existing)
        .groupBy(*ENTRY_ORDER)
        .agg(F.bool_or("recorded").alias("recorded"))
        .filter("NOT recorded")
    )
