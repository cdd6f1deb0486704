"""Forecast daily lead volume per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.sources.scratch import checkpoint_result

_WEEKS_OF_HISTORY = 8
_WEEKLY_DECAY = 0.85


def lead_volume_forecast(leads: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecast the `weeks` after the latest lead, and backtest on the `weeks` up to it.

    Each day's forecast is a weighted mean of the same weekday over the eight weeks before the forecast origin.
    Weights decay exponentially to track seasonality. The highest and lowest values are winsorized so that a single
    campaign or outage isn't projected forward. The backtest uses no data from its own period.
    """
    horizon_days = 7 * weeks
    daily_counts = checkpoint_result(
        leads.groupBy("lead_source", "date_created").agg(F.count("*").alias("leads"))
    )
    # `age` is the number of days before the latest lead. Collect only the days within the lookback window.
    map_entry_sql = (
        f"if(age < {horizon_days + 7 * _WEEKS_OF_HISTORY}, struct(age, leads), NULL)"
    )
    recent_counts = (
        daily_counts.withColumn(
            "last_day", daily_counts.select(F.max("date_created")).scalar()
        )
        .withColumn("age", F.datediff("last_day", "date_created"))
        .groupBy("lead_source", "last_day")
        .agg(F.expr(f"map_from_entries(collect_list({map_entry_sql})) AS leads_by_age"))
    )

    min_age = f"if(is_backtest, {horizon_days}, 0) + pmod(-days_ahead, 7)"
    weekly_lags = ", ".join(
        _leads_at_age(f"{min_age} + {7 * week}") for week in range(_WEEKS_OF_HISTORY)
    )
    weights = [_WEEKLY_DECAY**week for week in range(_WEEKS_OF_HISTORY)]
    winsorized_mean = " + ".join(
        f"{weight / sum(weights)}D * least(greatest(past[{week}], ranked[1]), element_at(ranked, -2))"
        for week, weight in enumerate(weights)
    )
    return (
        recent_counts.withColumn(
            "days_ahead",
            F.expr(f"explode(sequence({1 - horizon_days}, {horizon_days}))"),
        )
        .withColumn("is_backtest", F.expr("days_ahead <= 0"))
        .withColumn("past", F.expr(f"array({weekly_lags})"))
        .withColumn("ranked", F.sort_array("past"))
        .selectExpr(
            "lead_source",
            "date_add(last_day, days_ahead) AS forecast_date",
            "is_backtest",
            f"if(is_backtest, {_leads_at_age('-days_ahead')}, NULL) AS actual_leads",
            f"{winsorized_mean} AS forecast_leads",
        )
    )


def _leads_at_age(age_sql: str) -> str:
    return f"coalesce(try_element_at(leads_by_age, {age_sql}), 0)"
