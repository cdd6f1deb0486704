"""Lead volume trends over time.

The monthly and quarterly reports group by the stored month columns and accept the lead table or its summary (see
the `totals` module). `month_num` does not include the year, so pass one year of data at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.functions.arithmetic import percent
from leadfunnel.functions.dates import QUARTER_EXPR
from leadfunnel.operators.totals import (
    CONVERSION_RATE,
    MEAN_HOURS,
    REVENUE_OR_ZERO,
    aggregate_totals,
)


def monthly_trend(leads: DataFrame) -> DataFrame:
    """Return leads, conversions, revenue and response time per month. Months with no leads are omitted."""
    return (
        aggregate_totals(leads, "month_num", "month")
        .selectExpr(
            "month_num",
            "month AS month_label",
            "n_leads AS total_leads",
            "n_won AS conversions",
            f"{CONVERSION_RATE} AS conversion_rate_pct",
            f"{REVENUE_OR_ZERO} AS monthly_revenue",
            f"{MEAN_HOURS} AS avg_response_hours",
        )
        .orderBy("month_num", "month_label")
    )


def quarterly_trend(leads: DataFrame) -> DataFrame:
    """Return leads, conversions and revenue per quarter."""
    return (
        aggregate_totals(leads, F.expr(f"{QUARTER_EXPR} AS quarter"))
        .selectExpr(
            "quarter",
            "n_leads AS total_leads",
            "n_won AS conversions",
            f"{CONVERSION_RATE} AS conversion_rate_pct",
            f"{REVENUE_OR_ZERO} AS quarterly_revenue",
        )
        .orderBy("quarter")
    )


def month_over_month(leads: DataFrame) -> DataFrame:
    """Return lead growth over the previous month with leads. The unpartitioned window has only one row per month."""
    change_sql = "n_leads - prev_month_leads"
    return (
        aggregate_totals(leads, "month_num", "month")
        .withColumn(
            "prev_month_leads",
            F.lag("n_leads").over(Window.orderBy("month_num", "month")),
        )
        .selectExpr(
            "month_num",
            "month",
            "n_leads AS leads",
            "prev_month_leads",
            f"{change_sql} AS mom_change",
            f"{percent(change_sql, 'prev_month_leads')} AS mom_growth_pct",
        )
        .orderBy("month_num", "month")
    )


def source_mix_by_month(leads: DataFrame) -> DataFrame:
    """Return lead counts per month and source, largest source first within each month."""
    return (
        aggregate_totals(leads, "month_num", "month", "lead_source")
        .selectExpr("month_num", "month", "lead_source", "n_leads AS leads")
        .orderBy("month_num", F.desc("leads"), "month", "lead_source")
    )


def monthly_rate_breakdown(leads: DataFrame) -> DataFrame:
    """Decompose each month's deviation from the overall conversion rate into mix and performance effects.

    The mix effect is the deviation expected if every (source, response bucket) segment converted at its overall
    rate. The performance effect is the remainder, due to rate changes within segments. Both are in percentage points.
    """
    segment_window_sql = "PARTITION BY lead_source, response_bucket"
    return (
        aggregate_totals(leads, "month_num", "month", "lead_source", "response_bucket")
        .withColumn(
            "usual_rate",
            F.expr(
                f"sum(n_won) OVER ({segment_window_sql}) / sum(n_leads) OVER ({segment_window_sql})"
            ),
        )
        .groupBy("month_num", "month")
        .agg(
            F.expr("sum(n_leads) AS n_leads"),
            F.expr("sum(n_won) AS n_won"),
            F.expr("sum(n_leads * usual_rate) / sum(n_leads) AS expected_rate"),
        )
        .withColumn("overall_rate", F.expr("sum(n_won) OVER () / sum(n_leads) OVER ()"))
        .selectExpr(
            "month_num",
            "month AS month_label",
            "n_leads AS total_leads",
            f"{CONVERSION_RATE} AS conversion_rate_pct",
            "100 * (expected_rate - overall_rate) AS mix_effect_pts",
            "100 * (n_won / n_leads - expected_rate) AS performance_effect_pts",
        )
        .orderBy("month_num", "month_label")
    )


def rolling_lead_volume(leads: DataFrame) -> DataFrame:
    """Return daily leads per source, with rolling totals over 7 and 28 calendar days and the 28-day conversion rate.

    The windows run over daily aggregates, so high-volume sources do not cause skew.
    """
    source_window = Window.partitionBy("lead_source").orderBy("day_number")
    window_7d = source_window.rangeBetween(-6, 0)
    window_28d = source_window.rangeBetween(-27, 0)
    return (
        aggregate_totals(leads, "lead_source", "date_created")
        .withColumn("day_number", F.unix_date("date_created"))
        .withColumns(
            {
                "leads_7d": F.sum("n_leads").over(window_7d),
                "leads_28d": F.sum("n_leads").over(window_28d),
                "won_28d": F.sum("n_won").over(window_28d),
            }
        )
        .selectExpr(
            "lead_source",
            "date_created",
            "n_leads AS leads",
            "leads_7d",
            "leads_28d",
            f"{percent('won_28d', 'leads_28d')} AS conversion_rate_28d_pct",
        )
    )
