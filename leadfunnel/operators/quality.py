"""Data quality checks. Each returns its results as a DataFrame, for manual review or downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.constraints import build_constraint_rules
from leadfunnel.functions.dates import month_label, month_number
from leadfunnel.functions.labels import Hours, format_hours, is_won, response_bucket
from leadfunnel.functions.stages import stage_name
from leadfunnel.operators.funnel import (
    count_reach,
    sort_by_funnel_order,
    with_previous_stage,
)
from leadfunnel.operators.joins import LookupTable, shuffle_join_by_lead
from leadfunnel.operators.stage_numbers import StageOrderLookup, stage_spans
from leadfunnel.schema import (
    CLOSED_ORDER,
    CLOSED_STAGE,
    FIRST_ORDER,
    LEADS,
    OUTLIER_HOURS,
    TableSpec,
)
from leadfunnel.sources.scratch import checkpoint_result

# Maps each audited lead column to the alias of its null count.
_NULL_COUNT_ALIASES = {
    name: f"null_{name}" for name in LEADS.columns if name != "response_bucket"
} | {"converted": "nullconverted"}


def explode_findings(df: DataFrame, checks: list[tuple[Column, Column]]) -> DataFrame:
    """Return one row per input row and matching (condition, value) check, with the value in `finding`.

    Most rows match no condition, so they are filtered out before the array is built.
    """
    has_finding = reduce(or_, (condition for condition, _ in checks))
    findings_array = F.array(*(F.when(condition, value) for condition, value in checks))
    return (
        df.filter(has_finding)
        .withColumn("finding", F.explode(findings_array))
        .filter(F.isnotnull("finding"))
    )


def constraint_violations(df: DataFrame, spec: TableSpec = LEADS) -> DataFrame:
    """Return one row per input row, column and violated rule in `spec`. Columns missing from `df` are skipped."""
    checks = [
        (
            rule.broken,
            F.expr(f"struct('{rule.column}' AS column_name, '{rule.name}' AS rule)"),
        )
        for rule in build_constraint_rules(spec)
        if rule.column in df.columns
    ]
    return explode_findings(df, checks).select("lead_id", "finding.*")


def duplicate_lead_ids(leads: DataFrame) -> DataFrame:
    """Return duplicate lead IDs with their row counts. Null IDs are treated as a single ID."""
    return (
        leads.groupBy("lead_id")
        .agg(F.count("*").alias("duplicates"))
        .filter("duplicates > 1")
    )


def null_audit(leads: DataFrame) -> DataFrame:
    """Return one row of null counts per column, excluding `response_bucket`, which is derived from `response_hours`."""
    return leads.selectExpr(
        *(
            f"sum(int({name} IS NULL)) AS {alias}"
            for name, alias in _NULL_COUNT_ALIASES.items()
        )
    )


def distinct_values(leads: DataFrame, column: str) -> DataFrame:
    """Return the sorted distinct raw values of a categorical column, to expose inconsistent spellings."""
    return leads.select(column).distinct().orderBy(column)


def deal_value_coverage(leads: DataFrame) -> DataFrame:
    """Count leads and positive deal values per outcome. The latter count is null if all deal values are null."""
    return leads.groupBy("converted").agg(
        F.expr("count(*) AS leads"),
        F.expr("sum(int(deal_value > 0)) AS has_deal_value"),
    )


def response_outliers(leads: DataFrame, max_hours: Hours = OUTLIER_HOURS) -> DataFrame:
    """Return leads whose first response took more than `max_hours`.

    The response hours column is named after the threshold, e.g. `over_30_days_response` or `over_36_hours_response`.
    """
    days, remainder = divmod(max_hours, 24)
    threshold_label = (
        f"{format_hours(max_hours).replace('.', '_')}_hours"
        if remainder
        else f"{format_hours(days)}_days"
    )
    return leads.filter(f"response_hours > {format_hours(max_hours)}").selectExpr(
        "lead_id", "lead_source", f"response_hours AS over_{threshold_label}_response"
    )


def lead_date_range(leads: DataFrame) -> DataFrame:
    """Return the earliest and latest lead creation dates."""
    return leads.selectExpr(
        "min(date_created) AS earliest_lead", "max(date_created) AS latest_lead"
    )


def lead_profile(
    leads: DataFrame, category_columns: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Compute `null_audit`, `lead_date_range` and each category's `distinct_values` in one scan, keyed by name."""
    group_stats_df = checkpoint_result(
        leads.groupBy(*category_columns.values()).agg(
            F.min("date_created").alias("earliest_lead"),
            F.max("date_created").alias("latest_lead"),
            *(
                F.count_if(F.isnull(name)).alias(alias)
                for name, alias in _NULL_COUNT_ALIASES.items()
            ),
        )
    )
    date_bounds_df = group_stats_df.selectExpr(
        "explode(array(earliest_lead, latest_lead)) AS date_created"
    )
    return {
        "null_audit": group_stats_df.select(
            *(F.sum(alias).alias(alias) for alias in _NULL_COUNT_ALIASES.values())
        ),
        "lead_date_range": lead_date_range(date_bounds_df),
        **{
            name: distinct_values(group_stats_df, column)
            for name, column in category_columns.items()
        },
    }


def derived_column_audit(leads: DataFrame) -> DataFrame:
    """Return stored response bucket and month values that no longer match their source columns."""
    date_created = F.col("date_created")
    expected_values = {
        "response_bucket": response_bucket(F.col("response_hours")),
        "month": month_label(date_created),
        "month_num": month_number(date_created),
    }
    checks = [
        (
            ~expected.eqNullSafe(F.col(name)),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("stored_value"),
                expected.cast("string").alias("expected_value"),
            ),
        )
        for name, expected in expected_values.items()
    ]
    return explode_findings(leads, checks).select("lead_id", "finding.*")


def find_unknown_leads(df: DataFrame, leads: DataFrame) -> LookupTable:
    """Return a lookup of the lead IDs present in `df` but not in `leads`, with `unknown` set to true.

    Only distinct IDs are shuffled. The result is usually small, in which case `df` can be split without a shuffle.
    """
    # Catalyst would push an anti join below the distinct, sending every row of a skewed lead ID to one task.
    ids_df = shuffle_join_by_lead(
        df.select("lead_id").distinct(),
        leads.selectExpr("lead_id", "true AS known"),
        "left",
    )
    return LookupTable(
        checkpoint_result(
            ids_df.filter(F.isnull("known")).selectExpr("lead_id", "true AS unknown")
        ),
        "lead_id",
    )


def orphan_history(
    history: DataFrame, leads: DataFrame, outline: DataFrame | None = None
) -> DataFrame:
    """Return history entries with no matching lead. Pass a precomputed `outline` to avoid shuffling the history."""
    return (
        find_unknown_leads(outline or history, leads)
        .join(history, "left_semi")
        .select(*history.columns)
    )


def funnel_monotonicity(
    history: DataFrame, reach: DataFrame | None = None
) -> DataFrame:
    """Compare each stage's reach with the previous stage's. `is_valid` is false where reach increases.

    Pass `reach`, the output of `count_reach`, to avoid recomputing it.
    """
    reach = with_previous_stage(reach or count_reach(history))
    return sort_by_funnel_order(
        reach.selectExpr(
            "*", "nvl(leads_reached <= prev_stage_leads, true) AS is_valid"
        )
    )


def stage_date_violations(
    history: DataFrame, outline: DataFrame | None = None, reach: DataFrame | None = None
) -> DataFrame:
    """Return stages where a lead's first entry predates its last entry in the nearest lower stage with a date.

    Pass a precomputed `outline` to avoid shuffling the history, and `reach` to avoid scanning it for stage names.
    """
    has_entry_date = F.isnotnull("entry_date")
    dated_df = history.filter(has_entry_date)
    out_of_order_df = stage_spans((outline or history).filter(has_entry_date)).filter(
        "entry_date < prev_entry_date"
    )
    named_df = StageOrderLookup(dated_df, reach).with_chosen_names(
        out_of_order_df, "min_by(stage, struct(entry_date, history_id))"
    )
    return named_df.select(
        "lead_id", "stage", "stage_order", "entry_date", "prev_entry_date"
    )


def validate_rebuilt_history(history: DataFrame) -> DataFrame:
    """Return rebuilt history entries that violate a `rule`: 'not_null' (null date) or 'date_order' (date too early).

    A rebuilt history has one entry per lead and funnel stage. `prev_entry_date` skips stages with a null date.
    """
    rule_sql = "CASE WHEN entry_date IS NULL THEN 'not_null' WHEN entry_date < prev_entry_date THEN 'date_order' END"
    return (
        stage_spans(history)
        .withColumns(
            {"stage": stage_name(F.col("stage_order")), "rule": F.expr(rule_sql)}
        )
        .filter(F.isnotnull("rule"))
        .select(
            "lead_id", "stage", "stage_order", "entry_date", "prev_entry_date", "rule"
        )
    )


def final_stage_reconciliation(leads: DataFrame, history: DataFrame) -> DataFrame:
    """Return leads whose final stage or outcome does not match the furthest funnel stage in their history."""
    funnel_entries_df = history.filter(
        F.col("stage_order").between(FIRST_ORDER, CLOSED_ORDER)
    )
    max_order_df = funnel_entries_df.groupBy("lead_id").agg(
        F.max("stage_order").alias("stage_order")
    )
    furthest_stage_df = (
        StageOrderLookup(funnel_entries_df)
        .with_chosen_names(max_order_df, "max(stage)")
        .selectExpr("lead_id", "stage AS history_stage")
    )
    history_stage = F.col("history_stage")
    checks = [
        (history_stage.isNull(), F.lit("no_history")),
        (history_stage != F.col("sales_stage"), F.lit("stage_mismatch")),
        ((history_stage == CLOSED_STAGE) != is_won(), F.lit("outcome_mismatch")),
    ]
    return explode_findings(
        shuffle_join_by_lead(leads, furthest_stage_df, "left"), checks
    ).selectExpr(
        "lead_id", "finding AS problem", "sales_stage", "converted", "history_stage"
    )
