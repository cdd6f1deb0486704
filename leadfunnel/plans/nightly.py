"""Nightly refresh of a store: each run merges one export and publishes the updated reports.

Results are written to `validation`, `analysis` and `dashboard` folders next to the store's tables (see `maintain`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadfunnel.concurrency import run_concurrently
from leadfunnel.operators.funnel import count_reach
from leadfunnel.operators.outline import build_history_summary
from leadfunnel.operators.totals import summarize
from leadfunnel.plans import maintain
from leadfunnel.plans.analyse import run_analysis
from leadfunnel.plans.publish import publish_views, write_dashboard_extracts
from leadfunnel.plans.validate import Period, validate
from leadfunnel.schema import HISTORY, LEADS
from leadfunnel.sources.catalog import create_namespace, quote_identifier
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import checkpoint_result, work_folder


def publish_store(store: Folder, namespace: str) -> None:
    """Register the store's two tables in `namespace`, and publish the six views on top of them."""
    publish_views(store.spark, *register_store_tables(store, namespace), namespace)


def register_store_tables(store: Folder, namespace: str) -> list[str]:
    """Register each table's latest version as a catalog view, and return the qualified names.

    Downstream views pick up the new versions automatically.
    """
    create_namespace(store, namespace)
    qualified_names = []
    for spec, table in (
        (LEADS, maintain.get_lead_table(store)),
        (HISTORY, maintain.get_history_table(store)),
    ):
        qualified_names.append(quote_identifier(namespace, spec.name))
        query = f"SELECT {', '.join(spec.columns)} FROM ({table.as_sql()})"
        store.spark.sql(f"CREATE OR REPLACE VIEW {qualified_names[-1]} AS {query}")
    return qualified_names


def nightly_refresh(
    raw: DataFrame,
    events: DataFrame,
    store: Folder,
    namespace: str,
    period: Period | None = None,
) -> DataFrame:
    """Merge the export, append the events, refresh all reports, and return the validation report.

    Every step is idempotent, so an interrupted run can simply be restarted. A lead's events are not treated as
    orphans even if all of its exported rows were rejected.
    """
    lead_table = maintain.get_lead_table(store)
    lead_table.compact()
    known_lead_ids = lead_table.read().select("lead_id").union(raw.select("lead_id"))
    run_concurrently(
        store.spark,
        lambda: maintain.merge_lead_export(raw, store),
        lambda: maintain.append_stage_history(events, known_lead_ids, store),
    )
    return _write_reports(store, namespace, period)


def _write_reports(store: Folder, namespace: str, period: Period | None) -> DataFrame:
    """Write all reports and return the validation report.

    The lead table compaction, lead summary, per-lead history summary and funnel counts are each computed once and
    shared by all reports.
    """
    create_namespace(store, namespace)
    with work_folder(store.spark) as work_dir:
        history_summary, _ = run_concurrently(
            store.spark,
            lambda: build_history_summary(
                maintain.get_history_table(store).read(), work_dir, namespace
            ),
            lambda: maintain.get_lead_table(store).compact(latest_is_final=True),
        )
        leads, history = maintain.read_tables(store)
        lead_summary, reach = run_concurrently(
            store.spark,
            lambda: checkpoint_result(summarize(leads)),
            lambda: checkpoint_result(count_reach(history_summary)),
        )
        validation_report, *_ = run_concurrently(
            store.spark,
            lambda: validate(
                leads,
                history,
                store.child("validation"),
                period,
                history_summary,
                reach,
            ),
            lambda: register_store_tables(store, namespace),
            lambda: maintain.refresh_monthly_trend(store, lead_summary),
            lambda: run_analysis(
                leads, history_summary, store.child("analysis"), lead_summary, reach
            ),
            lambda: write_dashboard_extracts(
                lead_summary, history_summary, store.child("dashboard"), reach
            ),
        )
    return validation_report
