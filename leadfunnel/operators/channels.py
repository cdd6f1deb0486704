"""Overall KPIs and conversion reports by lead source.

Every report accepts the lead table or its pre-aggregated summary (see `aggregate_totals`). Company-wide metrics
use window functions over the report's per-source rows, which avoids a second scan of the leads.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.arithmetic import percent, ratio, to_wide_decimal
from leadfunnel.operators.totals import (
    CONVERSION_RATE,
    MEAN_DEAL,
    MEAN_HOURS,
    MEAN_WON_DEAL,
    REVENUE_OR_ZERO,
    aggregate_totals,
)
from leadfunnel.schema import MONEY, DECIMAL_0DP


def overall_kpis(leads: DataFrame) -> DataFrame:
    """Return one row of overall KPIs. Revenue and average deal value include all recorded values, won or not."""
    return aggregate_totals(leads).selectExpr(
        "n_leads AS total_leads",
        "n_won AS total_converted",
        f"{CONVERSION_RATE} AS conversion_rate_pct",
        "value_sum AS total_revenue",
        f"{MEAN_DEAL} AS avg_deal_value",
        f"{MEAN_HOURS} AS avg_response_hours",
    )


def source_overview(leads: DataFrame) -> DataFrame:
    """Return leads, conversions and revenue (null if no deal values) per source, highest conversion rate first."""
    return (
        aggregate_totals(leads, "lead_source")
        .selectExpr(
            "lead_source",
            "n_leads AS total_leads",
            "n_won AS converted",
            f"{CONVERSION_RATE} AS conversion_rate_pct",
            "value_sum AS revenue",
        )
        .orderBy(F.desc("conversion_rate_pct"), "lead_source")
    )


def source_performance(leads: DataFrame) -> DataFrame:
    """Return conversion, won deal size, revenue and response time metrics per source, highest conversion rate first."""
    return (
        aggregate_totals(leads, "lead_source")
        .selectExpr(
            "lead_source",
            "n_leads AS total_leads",
            "n_won AS converted",
            f"{CONVERSION_RATE} AS conversion_rate_pct",
            f"{MEAN_WON_DEAL} AS avg_deal_value",
            "value_sum AS total_revenue",
            f"{MEAN_HOURS} AS avg_response_hours",
        )
        .withColumn("company_revenue", F.expr("sum(total_revenue) OVER ()"))
        .selectExpr(
            "* EXCEPT (company_revenue)",
            f"{percent('total_revenue', 'company_revenue')} AS revenue_share_pct",
        )
        .orderBy(F.desc("conversion_rate_pct"), "lead_source")
    )


def source_index(leads: DataFrame) -> DataFrame:
    """Index each source's conversion rate against the pooled company rate; values above 100 outperform it."""
    index_sql = ratio(
        f"100 * {to_wide_decimal('n_won')} * company_leads",
        f"{to_wide_decimal('n_leads')} * company_won",
        DECIMAL_0DP,
    )
    return (
        _with_company_counts(leads)
        .selectExpr(
            "lead_source",
            f"{CONVERSION_RATE} AS conversion_rate_pct",
            f"{percent('company_won', 'company_leads')} AS company_avg_pct",
            f"{index_sql} AS performance_index",
        )
        .orderBy(F.desc("performance_index"), "lead_source")
    )


def source_rate_intervals(leads: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute the Wilson confidence interval of each source's conversion rate, so small sources aren't overrated.

    `versus_company` is 'above' or 'below' only if the interval excludes the company rate, and 'unclear' otherwise.
    """
    z_squared = f"{NormalDist().inv_cdf((1 + confidence) / 2) ** 2}D"
    margin = (
        f"sqrt({z_squared} * (n_won / n_leads * (n_leads - n_won) + {z_squared} / 4))"
    )
    lower_bound, upper_bound = (
        f"(n_won + {z_squared} / 2 {sign} {margin}) / (n_leads + {z_squared})"
        for sign in "-+"
    )
    comparison_sql = """CASE WHEN n_won > 0 AND low > company_won / company_leads THEN 'above'
                      WHEN n_won < n_leads AND high < company_won / company_leads THEN 'below'
                      ELSE 'unclear' END"""
    return (
        _with_company_counts(leads)
        .withColumns({"low": F.expr(lower_bound), "high": F.expr(upper_bound)})
        .selectExpr(
            "lead_source",
            "n_leads AS total_leads",
            f"{CONVERSION_RATE} AS conversion_rate_pct",
            "CAST(100 * low AS DECIMAL(18, 1)) AS rate_low_pct",
            "CAST(100 * high AS DECIMAL(18, 1)) AS rate_high_pct",
            f"{comparison_sql} AS versus_company",
        )
        .orderBy(F.desc("rate_low_pct"), "lead_source")
    )


def revenue_per_lead(leads: DataFrame) -> DataFrame:
    """Rank sources by revenue per lead, which is null for a source with no deal values."""
    return (
        aggregate_totals(leads, "lead_source")
        .selectExpr(
            "lead_source",
            "n_leads AS total_lead",
            "value_sum AS total_revenue",
            f"{ratio('value_sum', 'n_leads', MONEY)} AS revenue_per_lead",
        )
        .orderBy(F.desc("revenue_per_lead"), "lead_source")
    )


def source_efficiency(leads: DataFrame) -> DataFrame:
    """Return a scorecard per source, ranked by revenue per lead, which is zero for a source with no deal values."""
    return (
        aggregate_totals(leads, "lead_source")
        .selectExpr(
            "lead_source",
            f"{CONVERSION_RATE} AS conversion_rate_pct",
            f"{MEAN_HOURS} AS avg_response_hours",
            f"{MEAN_WON_DEAL} AS avg_deal_value",
            f"{ratio(REVENUE_OR_ZERO, 'n_leads', MONEY)} AS revenue_per_lead",
        )
        .orderBy(F.desc("revenue_per_lead"), "lead_source")
    )


def _with_company_counts(leads: DataFrame) -> DataFrame:
    return aggregate_totals(leads, "lead_source").selectExpr(
        "lead_source",
        "n_leads",
        "n_won",
        "sum(n_leads) OVER () AS company_leads",
        "sum(n_won) OVER () AS company_won",
    )
