"""Reallocate a fixed marketing budget across lead sources to maximize revenue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.arithmetic import ratio
from leadfunnel.operators.totals import aggregate_totals
from leadfunnel.schema import MONEY
from leadfunnel.sources.scratch import checkpoint_result

# Floor on a source's return, as a fraction of the average. It gives zero-revenue sources the lowest priority
# without excluding them, since the budget must still be allocated once every other source reaches its cap.
_MIN_RETURN = 0.01


def channel_budget_reallocation(
    leads: DataFrame,
    relative_costs: Mapping[str, float] | None = None,
    elasticity: float = 0.5,
    max_shift: float = 0.3,
) -> DataFrame:
    """Return each source's current and recommended budget share, and the expected change in won revenue.

    The tables have no spend data, so spend is estimated as lead count times the per-lead cost in `relative_costs`
    (default 1). Revenue has diminishing returns, growing with spend to the power of `elasticity`. Each source's
    budget change is capped at `max_shift`, since the data says little about spend far from current levels.
    """
    if not (0 < elasticity < 1 and 0 <= max_shift < 1):
        raise ValueError("elasticity and max_shift must lie between 0 and 1")
    cost_per_lead = F.lit(1.0)
    for source, relative_cost in (relative_costs or {}).items():
        cost_per_lead = F.when(F.col("lead_source") == source, relative_cost).otherwise(
            cost_per_lead
        )

    # Marginal returns are equal when each budget is scaled in proportion to the source's weight (`appeal`).
    relative_return = (
        f"greatest(try_divide(revenue, sum(revenue) OVER ()) / share, {_MIN_RETURN})"
    )
    source_stats = checkpoint_result(
        aggregate_totals(leads, "lead_source")
        .selectExpr("lead_source", "n_leads", "greatest(won_value_sum, 0) AS revenue")
        .withColumn("spend", F.col("n_leads") * cost_per_lead)
        .withColumn("share", F.expr("spend / sum(spend) OVER ()"))
        .withColumn("appeal", F.expr(f"pow({relative_return}, {1 / (1 - elasticity)})"))
    )
    min_factor = 1 - max_shift
    max_factor = 1 + max_shift
    factor = (
        F.col("appeal")
        * _solve_budget_scale(source_stats, min_factor, max_factor).scalar()
    )
    return (
        source_stats.withColumn(
            "factor", F.least(F.greatest(factor, F.lit(min_factor)), F.lit(max_factor))
        )
        .selectExpr(
            "lead_source",
            "n_leads AS total_leads",
            f"{ratio('revenue', 'n_leads', MONEY)} AS won_revenue_per_lead",
            "CAST(100 * share AS DECIMAL(5, 2)) AS current_share_pct",
            "CAST(100 * share * factor AS DECIMAL(5, 2)) AS recommended_share_pct",
            "CAST(100 * (factor - 1) AS DECIMAL(18, 1)) AS budget_change_pct",
            f"CAST(revenue * (pow(factor, {elasticity}) - 1) AS DECIMAL(22, 0)) AS expected_revenue_change",
        )
        .orderBy(
            F.desc("budget_change_pct"), F.desc("won_revenue_per_lead"), "lead_source"
        )
    )


def _solve_budget_scale(
    source_stats: DataFrame, min_factor: float, max_factor: float
) -> DataFrame:
    """Find the scale at which the factors `scale * appeal`, clipped to their bounds, preserve total spend.

    Total spend is piecewise linear and non-decreasing in the scale, with breakpoints where a source leaves
    `min_factor` or reaches `max_factor`. The window therefore processes only two rows per source.
    """
    breakpoints = source_stats.selectExpr(
        f"""stack(2, {min_factor} / appeal, share * appeal, -share * {min_factor},
                     {max_factor} / appeal, -share * appeal, share * {max_factor}) AS (scale, slope, fixed)"""
    )
    segments = breakpoints.selectExpr(
        "scale",
        "sum(slope) OVER (ORDER BY scale) AS slope",
        f"{min_factor} + sum(fixed) OVER (ORDER BY scale) AS fixed",
    ).selectExpr("scale", "slope", "1 - fixed - slope * scale AS unspent")
    return segments.filter("unspent >= -1e-12").selectExpr(
        "max_by(scale + if(slope > 0 AND unspent > 1e-12, unspent / slope, 0), scale)"
    )
