"""Impute missing values for won deals.

Deal sizes are long-tailed and relative error is what matters, so the model uses medians on a log scale.
Each source's estimate is its median shrunk toward the global median, with more shrinkage for smaller samples.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.labels import is_won
from leadfunnel.operators.joins import LookupTable
from leadfunnel.operators.ranking import (
    compute_cumulative_amount_counts,
    doubled_median_sql,
)
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import checkpoint_result


def estimate_deal_values(
    leads: DataFrame, holdout_from: date, output: Folder
) -> DataFrame:
    """Return an `estimated_value` for every won lead, trained on known values of leads created before `holdout_from`.

    `split` is 'train', 'holdout', or 'missing' if the value is null or not positive. Writes the per-source estimates
    to `model`, and the holdout errors of the model and a per-source median baseline to `quality`.
    """
    split = (
        F.when(F.expr("deal_value IS NULL OR deal_value <= 0"), "missing")
        .when(F.col("date_created") < holdout_from, "train")
        .otherwise("holdout")
    )
    deals = leads.filter(is_won()).select(
        "lead_id", "lead_source", split.alias("split"), "deal_value"
    )
    model = output.write("model", _fit(deals.filter("split = 'train'")))
    fallback_value = F.lit(
        model.filter(F.isnull("lead_source"))
        .select(F.max("estimated_value"))
        .first()[0]
    )
    predictions = (
        LookupTable(model, "lead_source")
        .join(deals)
        .withColumns(
            {
                name: F.coalesce(name, fallback_value)
                for name in ("estimated_value", "median_value")
            }
        )
    )
    output.write(
        "quality",
        predictions.filter("split = 'holdout'").selectExpr(
            "count(*) AS holdout_deals",
            "avg(abs(ln(estimated_value / deal_value))) AS model_error",
            "avg(abs(ln(median_value / deal_value))) AS baseline_error",
        ),
    )
    return predictions.select("lead_id", "split", "deal_value", "estimated_value")


def _fit(deals: DataFrame) -> DataFrame:
    """Compute the median and shrinkage estimate per source, plus a pooled row with a null `lead_source`."""
    values = deals.selectExpr(
        "explode(array(lead_source, NULL)) AS lead_source",
        "bigint(deal_value) AS value",
    )
    source_stats = checkpoint_result(
        compute_cumulative_amount_counts(values, "lead_source", "value")
        .groupBy("lead_source")
        .agg(
            F.expr("sum(n) AS deals"),
            F.expr(f"{doubled_median_sql('value')} / 2 AS median_value"),
            F.expr(
                "sum(n * pow(ln(value), 2)) / sum(n) - pow(sum(n * ln(value)) / sum(n), 2) AS variance"
            ),
        )
    )
    pooled_stats = source_stats.selectExpr(
        """struct(
            max(median_value) FILTER (WHERE lead_source IS NULL) AS median_value,
            max(variance) FILTER (WHERE lead_source IS NULL) AS variance,
            sum(deals * variance) FILTER (WHERE lead_source IS NOT NULL) / max(deals) AS within_sources)"""
    )
    # Weight each source's median by the between-source variance relative to that median's sampling variance.
    between_variance = "greatest(pool.variance - pool.within_sources, 0)"
    sampling_variance = "pi() / 2 * greatest(pool.within_sources, 0) / deals"
    source_weight = f"nvl(try_divide({between_variance}, {between_variance} + {sampling_variance}), 1)"
    return source_stats.withColumn("pool", pooled_stats.scalar()).selectExpr(
        "lead_source",
        "deals",
        "median_value",
        f"pool.median_value * pow(median_value / pool.median_value, {source_weight}) AS estimated_value",
    )
