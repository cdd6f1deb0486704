"""Approximate metrics for interactive dashboards. Only sketches and partial counts are shuffled, never lead rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.arithmetic import money_sum
from leadfunnel.operators.ranking import (
    compute_cumulative_amount_counts,
    compute_cumulative_counts,
    value_at_rank_sql,
)
from leadfunnel.schema import MONEY

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
_HLL_LG_CONFIG_K = 14


def approx_funnel_reach(history: DataFrame) -> DataFrame:
    """Return entry counts and approximate distinct leads per stage and month, plus all-time totals (null month)."""
    monthly_sketches_df = _build_lead_sketches(
        history, "stage", F.trunc("entry_date", "month").alias("entry_month")
    )
    return monthly_sketches_df.groupingSets(
        [("stage", "entry_month"), ("stage",)], "stage", "entry_month"
    ).agg(
        F.sum("entries").alias("entries"),
        _estimate_distinct_leads().alias("leads_estimate"),
    )


def approx_active_leads(history: DataFrame, window_days: int = 30) -> DataFrame:
    """Return entry counts and approximate distinct leads over the trailing `window_days`, for each day with entries.

    Daily sketches, rather than individual entries, are exploded into the windows that cover them.
    """
    return (
        _build_lead_sketches(history, "entry_date")
        .withColumn(
            "as_of_date",
            F.explode(
                F.sequence("entry_date", F.date_add("entry_date", window_days - 1))
            ),
        )
        .groupBy("as_of_date")
        .agg(
            F.sum("entries").alias(f"entries_{window_days}d"),
            _estimate_distinct_leads().alias("active_leads_estimate"),
            F.max("entry_date").alias("latest_entry"),
        )
        .filter("latest_entry = as_of_date")
        .drop("latest_entry")
    )


def approx_response_percentiles(leads: DataFrame) -> DataFrame:
    """Return p50, p90 and p99 response times per source, since the mean is dominated by outliers.

    Percentiles are computed from counts per response time. Unlike quantile sketches, counts merge exactly and in parallel.
    """
    percentiles = (
        F.expr(f"{_percentile_sql('response_hours', pct)} AS p{pct}_hours")
        for pct in (50, 90, 99)
    )
    return (
        compute_cumulative_counts(leads, "lead_source", "response_hours")
        .groupBy("lead_source")
        .agg(F.sum("n").alias("responses"), *percentiles)
    )


def approx_top_quartile_deals(leads: DataFrame) -> DataFrame:
    """Summarize deals at or above the 75th percentile by source. All ties are included, so no ranking is needed."""
    deals_df = leads.filter(F.isnotnull("deal_value"))
    counts_df = compute_cumulative_amount_counts(
        deals_df.withColumn("everything", F.lit(True)), "everything", "deal_value"
    )
    cutoff_value = counts_df.selectExpr(_percentile_sql("deal_value", 75)).first()[0]
    return (
        deals_df.withColumn("cut_value", F.lit(cutoff_value).cast(MONEY))
        .groupBy("lead_source", "cut_value")
        .agg(
            F.expr("count(*) AS valued_deals"),
            F.expr("count_if(deal_value >= cut_value) AS high_value_deals"),
            F.expr(
                f"{money_sum('if(deal_value >= cut_value, deal_value, 0)')} AS high_value_revenue"
            ),
        )
        .select(
            "lead_source",
            "valued_deals",
            "cut_value",
            "high_value_deals",
            "high_value_revenue",
        )
    )


def _percentile_sql(value_col: str, pct: int) -> str:
    return value_at_rank_sql(value_col, f"({pct} * n_all + 99) DIV 100")


def _build_lead_sketches(history: DataFrame, *keys: str | Column) -> DataFrame:
    hashed_df = history.select(*keys, F.xxhash64("lead_id").alias("lead_hash"))
    return hashed_df.groupBy(*hashed_df.columns[:-1]).agg(
        F.count("*").alias("entries"),
        F.hll_sketch_agg("lead_hash", _HLL_LG_CONFIG_K).alias("sketch"),
    )


def _estimate_distinct_leads() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))
