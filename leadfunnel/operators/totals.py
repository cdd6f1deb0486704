"""Additive aggregates of the lead table and the report metrics derived from them.

Every lead report is a rollup of these totals, so it accepts either the lead table or `summarize(leads)`, which has
a few thousand rows regardless of input size. This lets a job run many reports with a single scan of the leads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.arithmetic import money_sum, percent, ratio
from leadfunnel.functions.labels import Hours, format_hours, is_fast_response
from leadfunnel.schema import FAST_HOURS, HOURS, MONEY, MONEY_TOTAL, WON

_IS_WON = f"converted = '{WON}'"
_WON_VALUE = f"if({_IS_WON}, deal_value, NULL)"
_COUNT_FAST_TEMPLATE = "sum(int(response_hours <= {}))"
_SUM_TEMPLATE = "sum({})"
_SUM_MONEY_TEMPLATE = f"CAST(sum({{}}) AS {MONEY_TOTAL.simpleString()})"

# Maps each total to (SQL aggregate over lead rows, template for merging partial aggregates).
_AGGREGATE_EXPRS = {
    "n_leads": ("count(*)", "coalesce(sum({}), 0)"),
    "n_won": (f"sum(int({_IS_WON}))", _SUM_TEMPLATE),
    "n_valued": ("count(deal_value)", _SUM_TEMPLATE),
    "value_sum": (money_sum("deal_value"), _SUM_MONEY_TEMPLATE),
    "n_won_valued": (f"count({_WON_VALUE})", _SUM_TEMPLATE),
    "won_value_sum": (money_sum(_WON_VALUE), _SUM_MONEY_TEMPLATE),
    "n_timed": ("count(response_hours)", _SUM_TEMPLATE),
    "n_fast": (_COUNT_FAST_TEMPLATE.format(FAST_HOURS), _SUM_TEMPLATE),
    "hours_sum": ("sum(response_hours)", _SUM_TEMPLATE),
    "hours_min": ("min(response_hours)", "min({})"),
    "hours_max": ("max(response_hours)", "max({})"),
}
_DIMENSIONS = (
    "lead_source",
    "response_bucket",
    "is_fast",
    "sales_stage",
    "converted",
    "month_num",
    "month",
)

CONVERSION_RATE = percent("n_won", "n_leads")
MEAN_HOURS = ratio("hours_sum", "n_timed", HOURS)
MEAN_DEAL = ratio("value_sum", "n_valued", MONEY)
MEAN_WON_DEAL = ratio("won_value_sum", "n_won_valued", MONEY)
REVENUE_OR_ZERO = "coalesce(value_sum, 0)"


def aggregate_totals(
    leads: DataFrame, *keys: str | Column, fast_hours: Hours = FAST_HOURS
) -> DataFrame:
    """Compute all totals by `keys`, from lead rows or a pre-aggregated summary. Keys may reference `is_fast`.

    Catalyst prunes unused totals and their input columns. A summary is already grouped using the default
    `fast_hours`, so any other threshold requires the lead table.
    """
    if "n_leads" in leads.columns:
        if fast_hours != FAST_HOURS:
            raise ValueError(
                f"a summary can't be split at {fast_hours} hours; pass the lead table"
            )
        aggregates = {
            name: merge_template.format(name)
            for name, (_, merge_template) in _AGGREGATE_EXPRS.items()
        }
    else:
        aggregates = {name: agg_sql for name, (agg_sql, _) in _AGGREGATE_EXPRS.items()}
        aggregates["n_fast"] = _COUNT_FAST_TEMPLATE.format(format_hours(fast_hours))
        leads = leads.withColumn("is_fast", is_fast_response(fast_hours))
    return leads.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def summarize(leads: DataFrame) -> DataFrame:
    """Pre-aggregate leads by every dimension that reports group or filter on."""
    return aggregate_totals(leads, *_DIMENSIONS)


def build_totals_query(leads_table: str, *keys: str) -> str:
    """Build a SQL query that computes the totals of `leads_table` by `keys`, for use in view definitions."""
    aggregates = [
        f"{agg_sql} AS {name}" for name, (agg_sql, _) in _AGGREGATE_EXPRS.items()
    ]
    return f"SELECT {', '.join([*keys, *aggregates])} FROM {leads_table} GROUP BY {', '.join(keys)}"
