"""Convert a raw export into two CSV outputs for downstream use: cleaned leads and their stage history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.operators.cleaning import clean_leads
from leadfunnel.operators.funnel import with_previous_stage
from leadfunnel.operators.history import build_stage_history
from leadfunnel.schema import LEADS
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import work_folder


def export_cleaned_leads(raw: DataFrame, output: Folder) -> DataFrame:
    """Clean the raw export, overwrite the CSV files under `cleaned_leads`, and return the cleaned leads."""
    cleaned = clean_leads(raw).select(*LEADS.columns)
    output.write_csv("cleaned_leads", cleaned)
    return cleaned


def export_stage_history(
    raw: DataFrame, events: DataFrame, output: Folder
) -> DataFrame:
    """Rebuild the stage history, write it as CSV files under `stage_history`, and return it.

    The history is validated first: nothing is exported if it fails the funnel monotonicity check.
    """
    history = build_stage_history(raw, events)
    with work_folder(output.spark) as work_dir:
        staged_history = work_dir.write("history", history)
        validate_funnel_monotonicity(staged_history)
        output.write_csv("stage_history", staged_history)
    return history


def validate_funnel_monotonicity(history: DataFrame) -> None:
    """Raise ValueError if any stage has more rows than the stage before it."""
    counts = history.groupBy("stage", "stage_order").agg(
        F.count("*").alias("leads_reached")
    )
    violation = (
        with_previous_stage(counts).filter("leads_reached > prev_stage_leads").first()
    )
    if violation:
        raise ValueError(
            f"{violation.stage} has {violation.leads_reached} rows, the stage before {violation.prev_stage_leads}"
        )
