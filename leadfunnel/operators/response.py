"""Reports on response time and conversion. Each accepts the lead table or its summary (see the `totals` module)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.arithmetic import (
    percent,
    product_of_ratios,
    ratio,
    to_wide_decimal,
)
from leadfunnel.functions.labels import (
    Hours,
    comparison_speed_labels,
    format_hours,
    response_speed,
)
from leadfunnel.operators.totals import CONVERSION_RATE, MEAN_HOURS, aggregate_totals
from leadfunnel.schema import FAST_HOURS, MONEY_TOTAL


def conversion_by_bucket(leads: DataFrame) -> DataFrame:
    """Return conversion per stored response bucket, highest rate first. Null and unknown buckets are included."""
    return (
        aggregate_totals(leads, "response_bucket")
        .selectExpr(
            "response_bucket",
            "n_leads AS total_leads",
            "n_won AS converted",
            f"{CONVERSION_RATE} AS conversion_rate_pct",
            f"{MEAN_HOURS} AS avg_response_hours",
        )
        .orderBy(F.desc("conversion_rate_pct"), "response_bucket")
    )


def fast_vs_slow(leads: DataFrame, fast_hours: Hours = FAST_HOURS) -> DataFrame:
    """Compare conversion for leads answered within `fast_hours` against all other leads, lowest rate first."""
    return (
        aggregate_totals(
            leads,
            response_speed(F.col("is_fast"), comparison_speed_labels(fast_hours)),
            fast_hours=fast_hours,
        )
        .selectExpr(
            "response_speed",
            "n_leads AS total_leads",
            "n_won AS converted",
            f"{CONVERSION_RATE} AS conversion_rate_pct",
        )
        .orderBy("conversion_rate_pct", "response_speed")
    )


def response_by_outcome(leads: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum response time for converted and unconverted leads."""
    return aggregate_totals(leads, "converted").selectExpr(
        "converted",
        f"{MEAN_HOURS} AS avg_response_hour",
        "hours_min AS min_response_hour",
        "hours_max AS max_response_hour",
    )


def response_by_source(leads: DataFrame, fast_hours: Hours = FAST_HOURS) -> DataFrame:
    """Return response time metrics per source, fastest first. Metrics are null for a source with no response times.

    The last two columns are named after `fast_hours`, e.g. `pct_within_1hr` or `pct_within_0_5hr`.
    """
    column_suffix = f"within_{format_hours(fast_hours).replace('.', '_')}hr"
    return (
        aggregate_totals(leads, "lead_source", fast_hours=fast_hours)
        .selectExpr(
            "lead_source",
            f"{MEAN_HOURS} AS avg_response_hours",
            "hours_min AS fastest_response",
            "hours_max AS slowest_response",
            f"n_fast AS responded_{column_suffix}",
            f"{percent('n_fast', 'n_leads')} AS pct_{column_suffix}",
        )
        .orderBy("avg_response_hours", "lead_source")
    )


def sla_uplift_estimate(leads: DataFrame, fast_hours: Hours = FAST_HOURS) -> DataFrame:
    """Estimate the extra conversions and revenue per source if slow leads converted at the same rate as fast leads.

    This measures the impact of a response SLA of `fast_hours`. It attributes the entire rate difference to response
    speed, so it is an upper estimate. The uplift is null for a source with no fast leads.
    """
    speed_totals_df = (
        aggregate_totals(leads, "lead_source", "is_fast", fast_hours=fast_hours)
        .groupBy("lead_source")
        .agg(
            F.expr("sum(if(is_fast, n_leads, 0)) AS fast_leads"),
            F.expr("sum(if(is_fast, 0, n_leads)) AS slow_leads"),
            F.expr("sum(if(is_fast, n_won, 0)) AS fast_won"),
            F.expr("sum(if(is_fast, 0, n_won)) AS slow_won"),
            F.expr("sum(won_value_sum) AS won_value_sum"),
            F.expr("sum(n_won_valued) AS n_won_valued"),
        )
    )
    # Scaling the gain by fast_leads keeps it an integer, which avoids intermediate rounding.
    scaled_gain = F.expr(
        f"{to_wide_decimal('slow_leads')} * fast_won - {to_wide_decimal('slow_won')} * fast_leads"
    )
    extra_revenue_sql = product_of_ratios(
        "scaled_gain", "fast_leads", "won_value_sum", "n_won_valued", MONEY_TOTAL
    )
    return speed_totals_df.withColumn("scaled_gain", scaled_gain).selectExpr(
        "lead_source",
        "fast_leads",
        "slow_leads",
        f"{ratio('scaled_gain', 'fast_leads')} AS extra_conversions",
        f"{extra_revenue_sql} AS extra_revenue",
    )
