"""Predict each lead's conversion probability from the features known at first contact.

The model is a logistic regression on response time and weekday. It is fitted on all leads and then per source,
with the pooled weights as the prior, so small sources shrink toward the pooled model and unseen ones fall back
to it. All features are binned, so one pass aggregates any number of leads into under 300 cells (feature
combinations) per source, which are used for fitting and evaluation. The model is saved as a table of weights,
and scoring joins against it.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.labels import is_won, response_band
from leadfunnel.models.logistic import fit_logistic, fit_per_source
from leadfunnel.operators.joins import LookupTable
from leadfunnel.schema import RESPONSE_BUCKETS
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import checkpoint_result

# `band` is the response bucket number, or 0 if the time is unknown. `delay` is log2(1 + response hours), binned.
_FEATURE_GROUP_COLUMNS = ("band", "delay", "weekend")
_FEATURES = {
    "w_base": "1",
    "w_delay": "delay",
    "w_weekend": "weekend",
    **{f"w_band_{band}": f"band = {band}" for band in range(len(RESPONSE_BUCKETS) + 1)},
}
_STEPS_PER_DOUBLING = 8
_MODEL_SCHEMA = ", ".join(
    ["lead_source STRING", *(f"{name} DOUBLE" for name in _FEATURES)]
)

# Ridge penalties. A source's intercept is shrunk toward the pooled model much less than its other weights.
_POOLED_PENALTY = 0.1
_SOURCE_PENALTY = np.array([1.0 if name == "w_base" else 25.0 for name in _FEATURES])


def score_leads(leads: DataFrame, holdout_from: date, output: Folder) -> DataFrame:
    """Train on the leads created before `holdout_from`, then score all leads with the saved model.

    Writes the weights to `model`, and the holdout metrics for the model and a baseline to `quality`.
    """
    labelled = leads.withColumns(
        {"is_holdout": F.col("date_created") >= holdout_from, "won": is_won()}
    )
    cells = checkpoint_result(
        _with_binned_features(labelled)
        .groupBy("is_holdout", "lead_source", *_FEATURE_GROUP_COLUMNS)
        .agg(F.count("*").alias("n_leads"), F.count_if("won").alias("n_won"))
    )
    output.write("model", _fit(cells.filter("NOT is_holdout")))
    model = ConversionModel(output)
    output.write("quality", _evaluate_holdout(cells, model))
    return model.score(labelled).select("lead_id", "is_holdout", "won", "score")


class ConversionModel:
    """Model saved by `score_leads`: per-source weights, plus pooled weights under a null `lead_source`."""

    def __init__(self, folder: Folder):
        weights = folder.read("model", _MODEL_SCHEMA)
        self._pooled = weights.filter(F.isnull("lead_source")).first()
        self._by_source = LookupTable(weights, "lead_source")

    def score(self, leads: DataFrame) -> DataFrame:
        """Add a `score` column from 0 to 1, which is null if the model had no training data."""
        return self.score_cells(_with_binned_features(leads)).select(
            *leads.columns, "score"
        )

    def score_cells(self, cells: DataFrame) -> DataFrame:
        """Add a `score` column to rows that already have the feature columns."""
        if self._pooled is None:
            return cells.withColumn("score", F.lit(None).cast("double"))
        log_odds = " + ".join(
            f"nvl({name}, {self._pooled[name]!r}D) * double({feature})"
            for name, feature in _FEATURES.items()
        )
        return self._by_source.join(cells).selectExpr(
            *cells.columns, f"1 / (1 + exp(-({log_odds}))) AS score"
        )


def _with_binned_features(leads: DataFrame) -> DataFrame:
    log_hours = "log2(1 + greatest(double(response_hours), 0))"
    return leads.withColumns(
        {
            "band": F.coalesce(response_band(F.col("response_hours")), F.lit(0)),
            "delay": F.expr(
                f"rint({log_hours} * {_STEPS_PER_DOUBLING}) / {_STEPS_PER_DOUBLING}"
            ),
            "weekend": F.expr("weekday(date_created) >= 5"),
        }
    )


def _fit(cells: DataFrame) -> DataFrame:
    input_exprs = [
        *(f"double({feature}) AS {name}" for name, feature in _FEATURES.items()),
        "n_leads",
        "n_won",
    ]
    pooled_cells = cells.groupBy(*_FEATURE_GROUP_COLUMNS).agg(
        F.sum("n_leads").alias("n_leads"), F.sum("n_won").alias("n_won")
    )
    training_rows = sorted(pooled_cells.selectExpr(*input_exprs).collect())
    if not training_rows:
        return cells.sparkSession.createDataFrame([], _MODEL_SCHEMA)

    def fit_weights(
        counts: np.ndarray, prior: np.ndarray | float, penalty: np.ndarray | float
    ) -> np.ndarray:
        return fit_logistic(
            counts[:, :-2], counts[:, -2], counts[:, -1], prior, penalty
        )

    pooled_weights = fit_weights(
        np.array(training_rows, dtype=float), 0.0, _POOLED_PENALTY
    )
    source_weights = fit_per_source(
        cells.selectExpr("lead_source", *input_exprs),
        lambda counts: fit_weights(counts, pooled_weights, _SOURCE_PENALTY),
        list(_FEATURES),
    )
    pooled_row = cells.sparkSession.range(1, numPartitions=1).select(
        F.lit(None), *map(F.lit, pooled_weights.tolist())
    )
    return source_weights.union(pooled_row)


def _evaluate_holdout(cells: DataFrame, model: ConversionModel) -> DataFrame:
    """Compute ROC AUC and Brier score for the model and a baseline, the training conversion rate per source and band."""
    training = cells.filter("NOT is_holdout")
    conversion_rate = F.expr("sum(n_won) / sum(n_leads)")
    band_rates = training.groupBy("lead_source", "band").agg(
        conversion_rate.alias("band_rate")
    )
    counts_by_score = (
        model.score_cells(cells.filter("is_holdout"))
        .join(band_rates, ["lead_source", "band"], "left")
        .withColumn(
            "baseline",
            F.coalesce("band_rate", training.select(conversion_rate).scalar()),
        )
        .unpivot(
            ["n_leads", "n_won"],
            [F.col("score").alias("model"), "baseline"],
            "scorer",
            "score",
        )
        .groupBy("scorer", "score")
        .agg(F.expr("sum(n_won) AS won"), F.expr("sum(n_leads - n_won) AS lost"))
    )
    negatives_below = F.expr(
        "sum(lost) OVER (PARTITION BY scorer ORDER BY score) - lost / 2"
    )
    return (
        counts_by_score.withColumn("outranked", negatives_below)
        .groupBy("scorer")
        .agg(
            F.expr("sum(won + lost) AS holdout_leads"),
            F.expr(
                "try_divide(sum(won * outranked), double(sum(won)) * sum(lost)) AS auc"
            ),
            F.expr(
                "sum(won * pow(1 - score, 2) + lost * pow(score, 2)) / sum(won + lost) AS brier_score"
            ),
        )
    )
