"""Restartable end-to-end pipeline from a raw export to published views.

Output folder layout, in step order:

    export_files                manifest of the export's input files
    screened_leads              the cleaned export, with a rejection reason on each invalid row
    quarantine                  the rejected rows
    sales_leads.parquet         the latest valid row for each lead
    lead_stage_history.parquet  one entry per stage that each of those leads reached
    history_findings            entries whose date is missing or too early
    validation/                 validation results for both tables; see `validate`
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadfunnel.concurrency import run_concurrently
from leadfunnel.functions.stages import parse_stage
from leadfunnel.operators.cleaning import (
    filter_accepted,
    clean_leads,
    filter_rejected,
    with_rejection_reason,
)
from leadfunnel.operators.history import build_stage_history
from leadfunnel.operators.merge import get_latest_per_lead
from leadfunnel.operators.quality import validate_rebuilt_history
from leadfunnel.operators.totals import aggregate_totals
from leadfunnel.operators.views import SOURCE_PERFORMANCE
from leadfunnel.plans.publish import publish_views, register_tables
from leadfunnel.plans.validate import Period, validate
from leadfunnel.schema import HISTORY, LEADS, RAW_LEADS, STAGE_COLUMNS
from leadfunnel.sources.catalog import quote_identifier
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import work_folder
from leadfunnel.sources.tables import read_events, read_raw_leads, list_table_files

_EXPORT_FILES = "export_files"


class StoredExport(NamedTuple):
    """The tables built from an export, and the data quality findings for its history."""

    leads: DataFrame
    history: DataFrame
    history_findings: DataFrame


def raw_to_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    namespace: str,
    period: Period | None = None,
) -> DataFrame:
    """Clean, store, validate and publish the export in `input_dir`, and return each source's scorecard.

    Rerunning with the same `output_dir` skips completed steps. Use a separate output folder for each new
    export; the tables and views in `namespace` are then repointed to it.
    """
    output = Folder(spark, output_dir)
    leads, history, _ = store_export(input_dir, output)

    validation_dir = output.child("validation")
    if not validation_dir.has("report"):
        validate(leads, history, validation_dir, period)

    publish_views(spark, *register_tables(output, namespace), namespace)
    performance = spark.table(
        quote_identifier(namespace, SOURCE_PERFORMANCE.name)
    ).drop("avg_deal_value")
    return performance.join(_pivot_stage_reach(leads), "lead_source")


def store_export(input_dir: str, output: Folder) -> StoredExport:
    """Run the steps through `history_findings`. Undated entries stay in the history and count as stages reached."""
    spark = output.spark
    raw = read_raw_leads(output.spark, input_dir)
    _validate_export_manifest(list_table_files(spark, input_dir, RAW_LEADS), output)
    with work_folder(spark):
        screened = output.write_once(
            "screened_leads", lambda: with_rejection_reason(clean_leads(raw))
        )
    _, leads = run_concurrently(
        spark,
        lambda: output.write_once("quarantine", lambda: filter_rejected(screened)),
        lambda: output.write_once(
            LEADS.dataset,
            lambda: get_latest_per_lead(filter_accepted(screened)).drop("exported_at"),
        ),
    )
    history = output.write_once(
        HISTORY.dataset,
        lambda: _rebuild_export_history(leads, raw, read_events(spark, input_dir)),
    )
    findings = output.write_once(
        "history_findings", lambda: validate_rebuilt_history(history)
    )
    return StoredExport(leads, history, findings)


def _validate_export_manifest(input_files: DataFrame, output: Folder) -> None:
    """Write the file manifest to a new output folder, or verify that an existing manifest matches this export."""
    if output.has(_EXPORT_FILES):
        manifest = output.read(_EXPORT_FILES)
        if (
            not input_files.subtract(manifest)
            .union(manifest.subtract(input_files))
            .isEmpty()
        ):
            raise ValueError(
                f"{output.root} was started from other input; give this export a folder of its own"
            )
    elif set(output.names()) <= {_EXPORT_FILES}:
        output.write(_EXPORT_FILES, input_files)
    else:
        raise ValueError(
            f"{output.root} holds other data; give this export a folder of its own"
        )


def _rebuild_export_history(
    leads: DataFrame, raw: DataFrame, events: DataFrame
) -> DataFrame:
    """Rebuild the stage history and assign history ids.

    Final stages come from the deduplicated leads. Contact dates come from the raw export, where none are imputed.
    """
    lead_attributes = leads.select("lead_id", "sales_stage").unionByName(
        raw.select("lead_id", "first_contact_time"), allowMissingColumns=True
    )
    return build_stage_history(lead_attributes, events).selectExpr(
        "monotonically_increasing_id() + 1 AS history_id", "*"
    )


def _pivot_stage_reach(leads: DataFrame) -> DataFrame:
    """Return one row per source and one column per stage, counting the leads that ended at or beyond that stage."""
    reach_exprs = (
        f"sum(if(final_order >= {order}, n_leads, 0)) AS {name}"
        for order, name in enumerate(STAGE_COLUMNS, 1)
    )
    return (
        aggregate_totals(leads, "lead_source", "sales_stage")
        .withColumn("final_order", parse_stage(F.col("sales_stage")))
        .groupBy("lead_source")
        .agg(*map(F.expr, reach_exprs))
    )
