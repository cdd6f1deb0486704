"""Publish dashboard data: catalog tables and views for SQL consumers, and extracts for file-based consumers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadfunnel.concurrency import run_concurrently
from leadfunnel.operators.funnel import count_reach
from leadfunnel.operators.totals import (
    CONVERSION_RATE,
    MEAN_HOURS,
    MEAN_WON_DEAL,
    REVENUE_OR_ZERO,
    aggregate_totals,
)
from leadfunnel.operators.views import ALL_VIEWS, View
from leadfunnel.schema import HISTORY, LEADS, STAGES
from leadfunnel.sources.catalog import (
    create_namespace,
    quote_identifier,
    register_table,
)
from leadfunnel.sources.folders import Folder

_VALUE_TYPE = "DECIMAL(24, 1)"
_MEASURES = {
    "leads": "n_leads",
    "won": "n_won",
    "rate": CONVERSION_RATE,
    "revenue": REVENUE_OR_ZERO,
    "avg_deal": MEAN_WON_DEAL,
    "avg_hours": MEAN_HOURS,
}

# Panels built from the lead table: panel name -> (row label expression, measures).
_LEAD_PANELS = {
    "kpi": ("'All'", tuple(_MEASURES)),
    "source_conversion": ("lead_source", ("rate",)),
    "monthly_volume": ("month", ("leads", "won")),
    "response_speed": ("response_bucket", ("rate",)),
    "revenue_volume": ("lead_source", ("leads", "revenue")),
    "source_table": ("lead_source", tuple(_MEASURES)),
}


def register_tables(folder: Folder, namespace: str) -> list[str]:
    """Register a data folder's lead and history tables in the catalog, and return their qualified names."""
    create_namespace(folder, namespace)
    return [register_table(folder, spec, namespace) for spec in (LEADS, HISTORY)]


def save_tables(
    leads: DataFrame, history: DataFrame, output: Folder, namespace: str
) -> DataFrame:
    """Overwrite the lead and history catalog tables, and return their row counts as read through the catalog."""
    run_concurrently(
        output.spark,
        lambda: output.write_table(
            LEADS.dataset, leads.to(StructType.fromDDL(LEADS.ddl))
        ),
        lambda: output.write_table(
            HISTORY.dataset, history.to(StructType.fromDDL(HISTORY.ddl))
        ),
    )
    counts = (
        output.spark.table(name).selectExpr(
            f"'{spec.name}' AS table_name", "count(*) AS row_count"
        )
        for spec, name in zip((LEADS, HISTORY), register_tables(output, namespace))
    )
    return reduce(DataFrame.union, counts)


def publish_views(
    spark: SparkSession,
    leads_table: str,
    history_table: str,
    namespace: str | None = None,
    views: Iterable[View] = ALL_VIEWS,
) -> None:
    """Create or replace the views over the lead and history tables, given as SQL identifiers.

    With a `namespace`, the views are persisted in the catalog; otherwise they are session-scoped temporary views.
    """
    view_type = "VIEW" if namespace else "TEMPORARY VIEW"

    def create_view(view: View) -> None:
        query = view.sql(leads_table, history_table)
        spark.sql(
            f"CREATE OR REPLACE {view_type} {_qualify_view_name(view, namespace)} AS {query}"
        )

    run_concurrently(spark, *(partial(create_view, view) for view in views))


def view_inventory(spark: SparkSession, namespace: str | None = None) -> DataFrame:
    """Return each published view's row count and lead total, for reconciliation against the base tables."""
    counts = (
        spark.table(_qualify_view_name(view, namespace)).selectExpr(
            f"'{view.name}' AS view_name",
            "count(*) AS row_count",
            f"nvl({view.lead_total}, 0) AS lead_total",
        )
        for view in ALL_VIEWS
    )
    return reduce(DataFrame.union, counts)


def dashboard_panels(
    leads: DataFrame, history: DataFrame, reach: DataFrame | None = None
) -> DataFrame:
    """Return the data for all seven panels in long format: panel, label, measure and value.

    Each table is scanned once, so the panels stay consistent with each other during concurrent writes.
    `leads` may be a lead summary. Passing `reach` avoids the history scan if its stage names are unique and non-null.
    """
    return _build_lead_panels(leads).unionByName(_build_funnel_panel(history, reach))


def write_dashboard_extracts(
    leads: DataFrame, history: DataFrame, output: Folder, reach: DataFrame | None = None
) -> DataFrame:
    """Write one extract per panel under `extracts/panel=<name>`, overwriting all seven in a single write."""
    return output.write(
        "extracts", dashboard_panels(leads, history, reach), partition_by="panel"
    )


def _build_lead_panels(leads: DataFrame) -> DataFrame:
    label_map_args = ", ".join(
        f"'{panel}', {label}" for panel, (label, _) in _LEAD_PANELS.items()
    )
    measure_cases = " ".join(
        f"WHEN '{panel}' THEN {_measure_map_sql(measures)}"
        for panel, (_, measures) in _LEAD_PANELS.items()
    )
    exploded_totals = aggregate_totals(
        leads, "lead_source", "response_bucket", "month"
    ).selectExpr("*", f"explode(map({label_map_args})) AS (panel, label)")
    return aggregate_totals(exploded_totals, "panel", "label").selectExpr(
        "panel", "label", f"explode(CASE panel {measure_cases} END) AS (measure, value)"
    )


def _measure_map_sql(measures: Iterable[str]) -> str:
    """Build a SQL map expression from each measure's name to its value."""
    return "map({})".format(
        ", ".join(
            f"'{name}', CAST({_MEASURES[name]} AS {_VALUE_TYPE})" for name in measures
        )
    )


def _build_funnel_panel(history: DataFrame, reach: DataFrame | None) -> DataFrame:
    # The panel groups by stage name only, so derive one stage_order per name and ignore the stored values.
    normalized_history = history.withColumn(
        "stage_order", F.expr(f"tinyint(array_position(array{STAGES}, stage))")
    )
    if (
        reach is None
        or not reach.groupBy("stage")
        .count()
        .filter("count > 1 OR stage IS NULL")
        .isEmpty()
    ):
        reach = count_reach(normalized_history)
    return reach.selectExpr(
        "'funnel' AS panel",
        "stage AS label",
        "'reached' AS measure",
        f"CAST(leads_reached AS {_VALUE_TYPE}) AS value",
    )


def _qualify_view_name(view: View, namespace: str | None) -> str:
    return quote_identifier(namespace, view.name) if namespace else view.name
