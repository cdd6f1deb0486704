"""Load CSV files into typed tables, enforcing primary and foreign key constraints.

A load overwrites the whole table, so it is idempotent; see `append` for incremental loads into
existing tables. Output folder layout:

    <table>.parquet       the loaded rows
    quarantine/<table>    invalid, conflicting and orphan lines, with their source file and rejection reason
    line_counts/<table>   the number of lines per outcome
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.concurrency import run_concurrently
from leadfunnel.operators.keys import (
    LOADED,
    get_loadable_rows,
    line_counts,
    get_quarantined_lines,
    resolve_duplicate_keys,
    classify_lines,
    split_clean_lines,
    assign_missing_ids,
)
from leadfunnel.schema import HISTORY, LEADS, TableSpec
from leadfunnel.sources.catalog import create_namespace, register_table
from leadfunnel.sources.csv_files import read_delivery
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import checkpoint_result, work_folder


@dataclass(frozen=True)
class LoadResult:
    """The outputs of a load, read back from the output folder."""

    table: DataFrame
    quarantine: DataFrame
    line_counts: DataFrame


def load_leads(csv_path: str, output: Folder) -> LoadResult:
    """Load lead files. Lines sharing a lead id are deduplicated if they match, and all rejected if they conflict."""
    with work_folder(output.spark) as work_dir:
        return _load_table(
            _parse_and_stage(csv_path, LEADS, work_dir), LEADS, output, work_dir
        )


def load_history(
    csv_path: str, output: Folder, leads: DataFrame | None = None
) -> LoadResult:
    """Load history files, handling duplicate ids as `load_leads` does and generating missing ids.

    If `leads` is given, entries that reference any other lead are quarantined as orphans.
    """
    with work_folder(output.spark) as work_dir:
        return _load_table(
            _parse_and_stage(csv_path, HISTORY, work_dir),
            HISTORY,
            output,
            work_dir,
            leads,
        )


def load_database(
    leads_csv: str, history_csv: str, output: Folder, namespace: str
) -> DataFrame:
    """Load the lead and history files as catalog tables, and return the line count per table and outcome.

    Leads are loaded first, because history entries may only reference loaded leads.
    """
    create_namespace(output, namespace)
    with work_folder(output.spark) as work_dir:
        leads_result, history_lines = run_concurrently(
            output.spark,
            lambda: load_leads(leads_csv, output),
            lambda: _parse_and_stage(history_csv, HISTORY, work_dir),
        )
        register_table(output, LEADS, namespace)
        history_result = _load_table(
            history_lines, HISTORY, output, work_dir, leads_result.table
        )
        register_table(output, HISTORY, namespace)
    return leads_result.line_counts.unionByName(history_result.line_counts)


def _parse_and_stage(csv_path: str, spec: TableSpec, work_dir: Folder) -> DataFrame:
    return work_dir.write("lines", read_delivery(work_dir.spark, csv_path, spec))


def _load_table(
    lines: DataFrame,
    spec: TableSpec,
    output: Folder,
    work_dir: Folder,
    leads: DataFrame | None = None,
) -> LoadResult:
    classified_lines = classify_lines(lines, spec, leads)
    clean_lines, remaining_lines = split_clean_lines(classified_lines, spec)
    remaining_lines = work_dir.write("rest", remaining_lines)
    records = work_dir.write("records", resolve_duplicate_keys(remaining_lines, spec))
    counts = line_counts(spec, classified_lines, records)
    if spec is HISTORY:
        counts = checkpoint_result(counts)

    def write_loadable_rows() -> DataFrame:
        loadable_rows = get_loadable_rows(spec, clean_lines, records)
        if spec is HISTORY:
            max_id = (
                counts.filter(F.col("outcome") == LOADED)
                .selectExpr("greatest(max(highest_key), 0)")
                .first()[0]
            )
            rows_without_id = remaining_lines.filter(F.col("outcome") == LOADED).select(
                *spec.columns, "serial"
            )
            loadable_rows = assign_missing_ids(
                loadable_rows, rows_without_id, max_id, work_dir
            )
        return output.write_table(spec.dataset, loadable_rows)

    results = run_concurrently(
        output.spark,
        write_loadable_rows,
        lambda: output.child("quarantine").write(
            spec.name, get_quarantined_lines(spec, remaining_lines, records)
        ),
        lambda: output.child("line_counts").write(
            spec.name, counts.drop("highest_key")
        ),
    )
    return LoadResult(*results)
