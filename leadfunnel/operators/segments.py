"""Segment performance reports: lead source by response speed, deal size, outcome and quarter.

All reports except `top_quartile_deals` accept the lead table or its summary (see the `totals` module).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.arithmetic import ratio
from leadfunnel.functions.dates import QUARTER_EXPR
from leadfunnel.functions.labels import Hours, response_speed, segment_speed_labels
from leadfunnel.operators.ranking import with_row_numbers, running_total
from leadfunnel.operators.totals import (
    CONVERSION_RATE,
    MEAN_HOURS,
    MEAN_WON_DEAL,
    REVENUE_OR_ZERO,
    aggregate_totals,
)
from leadfunnel.schema import FAST_HOURS, LOST, MONEY, MONEY_TOTAL
from leadfunnel.sources.scratch import checkpoint_result, work_folder

# At this block size, 12-digit values span at most two million blocks.
_VALUES_PER_BLOCK = 1_000_000


def source_speed_segments(
    leads: DataFrame, fast_hours: Hours = FAST_HOURS
) -> DataFrame:
    """Return conversion and average won deal value per source and response speed, highest rate first."""
    return (
        aggregate_totals(
            leads,
            "lead_source",
            response_speed(F.col("is_fast"), segment_speed_labels(fast_hours)),
            fast_hours=fast_hours,
        )
        .selectExpr(
            "lead_source",
            "response_speed",
            "n_leads AS leads",
            "n_won AS converted",
            f"{CONVERSION_RATE} AS conversion_rate_pct",
            f"{MEAN_WON_DEAL} AS avg_deal_value",
        )
        .orderBy(F.desc("conversion_rate_pct"), "lead_source", "response_speed")
    )


def fast_unconverted(leads: DataFrame, fast_hours: Hours = FAST_HOURS) -> DataFrame:
    """Count leads lost despite a response within `fast_hours` (a sign of poor qualification) by source and stage."""
    return (
        aggregate_totals(
            leads,
            "lead_source",
            "sales_stage",
            "converted",
            "is_fast",
            fast_hours=fast_hours,
        )
        .filter(f"converted = '{LOST}' AND is_fast")
        .selectExpr(
            "lead_source",
            "sales_stage AS furthest_stage",
            "n_leads AS leads",
            f"{MEAN_HOURS} AS avg_response_hours",
        )
        .orderBy(F.desc("leads"), "lead_source", "furthest_stage")
    )


def segment_cube(leads: DataFrame) -> DataFrame:
    """Return conversion and revenue by source, response bucket and quarter, with all subtotals.

    `rollup_level` is a bitmask of the rolled-up dimensions (source = 4, bucket = 2, quarter = 1) that distinguishes
    subtotals from stored nulls. Leads are pre-aggregated, so only the aggregates expand into the eight grouping sets.
    """
    return (
        aggregate_totals(leads, "lead_source", "response_bucket", "month_num")
        .withColumn("quarter", F.expr(QUARTER_EXPR))
        .cube("lead_source", "response_bucket", "quarter")
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("n_leads").alias("n_leads"),
            F.sum("n_won").alias("n_won"),
            F.sum("value_sum").cast(MONEY_TOTAL).alias("value_sum"),
        )
        .selectExpr(
            "rollup_level",
            "lead_source",
            "response_bucket",
            "quarter",
            "n_leads AS total_leads",
            "n_won AS converted",
            f"{CONVERSION_RATE} AS conversion_rate_pct",
            f"{REVENUE_OR_ZERO} AS revenue",
        )
    )


def top_quartile_deals(leads: DataFrame, num_tiles: int = 4) -> DataFrame:
    """Summarize the top 1/`num_tiles` of deals with a non-null value by source, highest revenue first.

    The top tile is exactly the last N // num_tiles deals ordered by value, then lead ID. The cutoff is found from
    counts per value, so only deals tied at the cutoff are sorted, and that sort is distributed across partitions.
    """
    deals_df = leads.filter(F.isnotnull("deal_value"))
    counts_df = checkpoint_result(
        deals_df.groupBy("lead_source", "deal_value").agg(F.count("*").alias("deals"))
    )
    value_counts_df = counts_df.groupBy("deal_value").agg(F.sum("deals").alias("deals"))
    num_below_top = counts_df.selectExpr(
        f"sum(deals) - sum(deals) DIV {num_tiles}"
    ).scalar()
    cutoff_row = (
        running_total(
            value_counts_df,
            "deal_value",
            "deals",
            F.expr(f"deal_value DIV {_VALUES_PER_BLOCK}"),
        )
        .withColumn("ties_in_top", F.col("running_total") - num_below_top)
        .filter("ties_in_top >= 0")
        .orderBy("deal_value")
        .first()
    )

    top_counts_df = (
        counts_df.filter(F.col("deal_value") > cutoff_row.deal_value)
        if cutoff_row
        else counts_df
    )
    if cutoff_row and cutoff_row.ties_in_top:
        at_cutoff_df = deals_df.filter(F.col("deal_value") == cutoff_row.deal_value)
        ties_df = checkpoint_result(
            at_cutoff_df.select("lead_id", "lead_source", "deal_value")
        )
        with work_folder(leads.sparkSession) as work:
            ranked_df = with_row_numbers(ties_df, ["lead_id"], "position", work=work)
            cutoff_lead_id = (
                ranked_df.filter(
                    F.col("position") == cutoff_row.deals - cutoff_row.ties_in_top + 1
                )
                .first()
                .lead_id
            )
        top_ties_df = ties_df.filter(F.col("lead_id") >= cutoff_lead_id)
        top_counts_df = top_counts_df.unionByName(
            top_ties_df.groupBy("lead_source", "deal_value").agg(
                F.count("*").alias("deals")
            )
        )
    return (
        top_counts_df.groupBy("lead_source")
        .agg(
            F.sum("deals").alias("high_value_deals"),
            F.expr("sum(deals * deal_value)").cast(MONEY_TOTAL).alias("total_revenue"),
        )
        .selectExpr(
            "lead_source",
            "high_value_deals",
            f"{ratio('total_revenue', 'high_value_deals', MONEY)} AS avg_deal_value",
            "total_revenue",
        )
        .orderBy(F.desc("total_revenue"), "lead_source")
    )
