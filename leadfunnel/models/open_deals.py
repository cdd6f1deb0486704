"""Forecast closes and revenue from open leads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.models.close_probability import stage_close_probability
from leadfunnel.operators.journeys import MAX_IDLE_DAYS, open_leads
from leadfunnel.operators.totals import aggregate_totals


def open_deal_forecast(
    leads: DataFrame, history: DataFrame, max_idle_days: int = MAX_IDLE_DAYS
) -> DataFrame:
    """Return the count, expected closes and expected revenue of non-stalled open leads per source and current stage.

    Each lead is weighted by its source's close probability for that stage and valued at the source's mean won deal.
    The leads being forecast count as neither won nor lost in those probabilities. The forecast is null for a source
    with no won or lost leads.
    """
    active_leads = open_leads(leads, history).filter(
        F.col("idle_days") <= max_idle_days
    )
    open_counts = active_leads.groupBy("lead_source", "stage_order").agg(
        F.count("*").alias("open_leads")
    )
    return (
        open_counts.join(
            stage_close_probability(leads, history, unfinished=active_leads),
            ["lead_source", "stage_order"],
            "left",
        )
        .join(aggregate_totals(leads, "lead_source"), "lead_source")
        .selectExpr(
            "lead_source",
            "stage_order",
            "open_leads",
            "open_leads * close_probability AS expected_closes",
            "open_leads * close_probability * try_divide(double(won_value_sum), n_won_valued) AS expected_revenue",
        )
    )
