"""Sketch and model queries. These have no reference SQL, so tests check them against error bounds and baselines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.models import (
    buckets,
    budget,
    close_probability,
    forecast,
    open_deals,
    response_decay,
)
from leadfunnel.models.conversion import score_leads
from leadfunnel.models.deal_value import estimate_deal_values
from leadfunnel.operators import sketches
from leadfunnel.sources.scratch import create_scratch_folder
from leadfunnel.sources.tables import read_history, read_leads

# Models are trained on leads created before this date and evaluated on the rest.
HOLDOUT_FROM = date(2024, 10, 1)


def approx_funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct leads entering each stage, per month and overall."""
    return sketches.approx_funnel_reach(read_history(spark, data_dir))


def approx_active_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily count of distinct leads with stage activity in the trailing 30 days."""
    return sketches.approx_active_leads(read_history(spark, data_dir))


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response time percentiles per source."""
    return sketches.approx_response_percentiles(read_leads(spark, data_dir))


def approx_top_quartile_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute high-value deals to sources using an upper-quartile threshold instead of an exact ranking."""
    return sketches.approx_top_quartile_deals(read_leads(spark, data_dir))


def stage_close_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of closing per source and stage, allowing for skipped stages and backward moves."""
    return close_probability.stage_close_probability(
        read_leads(spark, data_dir), read_history(spark, data_dir)
    )


def open_deal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast expected closes and revenue from active leads, per source and stage."""
    return open_deals.open_deal_forecast(
        read_leads(spark, data_dir), read_history(spark, data_dir)
    )


def response_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the decay in conversion odds as first response time increases, per source."""
    return response_decay.response_decay_fit(read_leads(spark, data_dir))


def lead_conversion_score(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict each lead's conversion probability from features known at first contact, so sales can prioritize."""
    return score_leads(
        read_leads(spark, data_dir),
        holdout_from,
        create_scratch_folder(spark, "conversion-model"),
    )


def deal_value_estimate(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Train a deal value model on won leads and estimate the missing values of won deals."""
    return estimate_deal_values(
        read_leads(spark, data_dir),
        holdout_from,
        create_scratch_folder(spark, "deal-model"),
    )


def lead_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each source's daily leads four weeks ahead, with a backtest on the last four weeks."""
    return forecast.lead_volume_forecast(read_leads(spark, data_dir))


def learned_response_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the three response time thresholds that best separate conversion rates."""
    return buckets.learned_response_buckets(read_leads(spark, data_dir))


def channel_budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend how to reallocate marketing budget across sources to maximize revenue."""
    return budget.channel_budget_reallocation(read_leads(spark, data_dir))
