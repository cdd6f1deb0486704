"""Incremental table maintenance: nightly lead upserts, history appends and the monthly summary refresh.

The jobs share a store folder, with one `VersionedTable` each. Every run commits a new version atomically, so an
interrupted run leaves either the old table or the new one. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.concurrency import run_concurrently
from leadfunnel.functions.constraints import UNKNOWN_LEAD_REASON
from leadfunnel.operators.cleaning import (
    filter_accepted,
    clean_leads,
    filter_rejected,
    with_rejection_reason,
)
from leadfunnel.operators.history import ENTRY_ORDER, find_unrecorded_entries
from leadfunnel.operators.joins import shuffle_join_by_lead
from leadfunnel.operators.merge import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    VALUE_COLUMNS,
    get_lead_upserts,
)
from leadfunnel.operators.ranking import with_row_numbers
from leadfunnel.operators.totals import (
    CONVERSION_RATE,
    REVENUE_OR_ZERO,
    aggregate_totals,
)
from leadfunnel.schema import HISTORY, LEADS, MONEY_TOTAL
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import work_folder
from leadfunnel.sources.tables import read_table
from leadfunnel.sources.versioned import VersionedTable

_MONTH_COLUMNS = ("month_num", "month")
_MONTHLY_SCHEMA = "month_num TINYINT, month STRING, n_leads BIGINT, n_won BIGINT, revenue DECIMAL(22, 0), refreshed_at BIGINT"


def get_lead_table(store: Folder) -> VersionedTable:
    """Return the lead table. Merged rows also record their export time, merge version, action and previous values."""
    replaced_ddl = ", ".join(
        f"{name} {LEADS.types[name].simpleString()}" for name in VALUE_COLUMNS
    )
    audit_ddl = f"exported_at TIMESTAMP, merged_in BIGINT, merge_action STRING, replaced STRUCT<{replaced_ddl}>"
    return VersionedTable(
        store.child(LEADS.name),
        f"{LEADS.ddl}, {audit_ddl}",
        [LEADS.key],
        f"merge_action = '{INSERTED}'",
    )


def get_history_table(store: Folder) -> VersionedTable:
    """Return the history table. Entries loaded without an id also record their source file's digest in `delivery`."""
    return VersionedTable(store.child(HISTORY.name), f"{HISTORY.ddl}, delivery BIGINT")


def read_tables(folder: Folder) -> tuple[DataFrame, DataFrame]:
    """Read the current leads and history, with only their schema columns, from a store or a plain data folder."""
    leads, history = (
        (
            read_table(folder.spark, folder.root, spec)
            if table.latest_version() is None
            else table.read()
        )
        for spec, table in (
            (LEADS, get_lead_table(folder)),
            (HISTORY, get_history_table(folder)),
        )
    )
    return leads.select(LEADS.columns), history.select(HISTORY.columns)


def get_monthly_table(store: Folder) -> VersionedTable:
    """Return the monthly totals table. Each version number matches the lead table version that it reflects."""
    return VersionedTable(store.child("monthly_trend"), _MONTHLY_SCHEMA, _MONTH_COLUMNS)


def seed_table(table: VersionedTable, read_rows: Callable[[], DataFrame]) -> None:
    """Initialize a table with the result of `read_rows`, unless it already has a version."""
    if table.latest_version() is None:
        table.replace(read_rows(), 0)


def seed_store(store: Folder, data_dir: str) -> None:
    """Seed the lead and history tables from `data_dir`."""
    run_concurrently(
        store.spark,
        lambda: seed_table(
            get_lead_table(store), lambda: read_table(store.spark, data_dir, LEADS)
        ),
        lambda: seed_table(
            get_history_table(store), lambda: read_table(store.spark, data_dir, HISTORY)
        ),
    )


def merge_lead_export(raw: DataFrame, store: Folder) -> DataFrame:
    """Clean an export, upsert it into the lead table, and return all leads with their `merge_action`.

    Only changed rows are written, and an older export never overwrites a newer one. Rows that violate a
    constraint are written to `quarantine/sales_leads-<version>` with the rejection reason.
    """
    table = get_lead_table(store)
    version = get_current_version(table) + 1
    with work_folder(store.spark) as work_dir:
        screened = work_dir.write("screened", with_rejection_reason(clean_leads(raw)))
        changes = get_lead_upserts(table.read(), filter_accepted(screened)).withColumn(
            "merged_in", F.expr(f"{version}L")
        )
        run_concurrently(
            store.spark,
            lambda: table.upsert(changes, version),
            lambda: quarantine(store, LEADS.name, version, filter_rejected(screened)),
        )
    action_expr = (
        f"if(merged_in = {version}, merge_action, '{UNCHANGED}') AS merge_action"
    )
    return table.read().selectExpr(*LEADS.columns, action_expr)


def append_stage_history(
    events: DataFrame, leads: DataFrame, store: Folder
) -> DataFrame:
    """Append the events missing from the history table, assigning new ids, and return the appended entries.

    Entries whose lead isn't in `leads` are written to `quarantine/lead_stage_history-<version>` instead.
    """
    table = get_history_table(store)
    version = get_current_version(table) + 1
    existing = table.read()
    known_lead_ids = leads.select("lead_id").distinct().withColumn("known", F.lit(True))
    with work_folder(store.spark) as work_dir:
        entries, max_id = run_concurrently(
            store.spark,
            lambda: work_dir.write(
                "entries",
                shuffle_join_by_lead(
                    find_unrecorded_entries(events, existing), known_lead_ids, "left"
                ),
            ),
            lambda: existing.selectExpr("greatest(max(history_id), 0)").first()[0],
        )
        new_entries = entries.filter("known").drop("known")
        orphans = entries.filter(F.isnull("known")).drop("known")
        run_concurrently(
            store.spark,
            lambda: table.append(
                with_row_numbers(
                    new_entries, ENTRY_ORDER, "history_id", work=work_dir, after=max_id
                ),
                version,
            ),
            lambda: quarantine(
                store,
                HISTORY.name,
                version,
                orphans.withColumn("reason", F.lit(UNKNOWN_LEAD_REASON)),
            ),
        )
    return table.changes(version - 1, version).select(HISTORY.columns)


def refresh_monthly_trend(
    store: Folder, lead_totals: DataFrame | None = None
) -> DataFrame:
    """Refresh the monthly summary to the lead table's latest version, and return it.

    The first call builds the full summary. Later calls read only the changes since the last refresh, and rewrite
    only the months that a changed lead moved into or out of; `refreshed` flags the months in the latest rewrite.
    Pass `lead_totals`, from `summarize` over the latest version, to avoid scanning the leads on the first call.
    """
    lead_table = get_lead_table(store)
    monthly_table = get_monthly_table(store)
    target_version = get_current_version(lead_table)
    monthly_version = monthly_table.latest_version()
    if monthly_version is None:
        monthly_table.replace(
            _compute_monthly_totals(lead_totals or lead_table.read(target_version)),
            target_version,
        )
    elif monthly_version < target_version:
        affected_months = _recompute_affected_months(
            monthly_table.read(), lead_table.changes(monthly_version, target_version)
        )
        monthly_table.upsert(
            affected_months.withColumn("refreshed_at", F.expr(f"{target_version}L")),
            target_version,
            delete_where="n_leads = 0",
        )
    return monthly_table.read().selectExpr(
        "month_num",
        "month AS month_label",
        "n_leads AS total_leads",
        "n_won AS conversions",
        f"{CONVERSION_RATE} AS conversion_rate_pct",
        "revenue AS monthly_revenue",
        f"refreshed_at <=> {target_version} AS refreshed",
    )


def _compute_monthly_totals(leads: DataFrame, sign: str = "+") -> DataFrame:
    return aggregate_totals(leads, *_MONTH_COLUMNS).selectExpr(
        *_MONTH_COLUMNS,
        f"{sign}n_leads AS n_leads",
        f"{sign}n_won AS n_won",
        f"{sign}{REVENUE_OR_ZERO} AS revenue",
    )


def _recompute_affected_months(
    summary: DataFrame, lead_changes: DataFrame
) -> DataFrame:
    """Return updated totals for the affected months: previous totals, plus new rows, minus replaced rows."""
    added = _compute_monthly_totals(
        lead_changes.filter(F.col("merge_action") != UNCHANGED)
    )
    removed = _compute_monthly_totals(
        lead_changes.filter(F.col("merge_action") == UPDATED).select("replaced.*"), "-"
    )
    deltas = added.union(removed).withColumn("touched", F.lit(True))
    return (
        deltas.unionByName(summary, allowMissingColumns=True)
        .groupBy(*_MONTH_COLUMNS)
        .agg(
            F.sum("n_leads").alias("n_leads"),
            F.sum("n_won").alias("n_won"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
            F.bool_or("touched").alias("touched"),
        )
        .filter("touched")
        .drop("touched")
    )


def get_current_version(table: VersionedTable) -> int:
    """Return the table's latest version, or raise FileNotFoundError if it hasn't been seeded."""
    version = table.latest_version()
    if version is None:
        raise FileNotFoundError(
            f"{table.folder.root} holds no table yet; seed it first"
        )
    return version


def quarantine(
    store: Folder, table_name: str, version: int, rejected_rows: DataFrame
) -> None:
    """Write the rows rejected from a table version to `quarantine/<table_name>-<version>`."""
    store.child("quarantine").write(f"{table_name}-{version}", rejected_rows)
