"""Binomial logistic regression on small per-source count tables aggregated by Spark."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from leadfunnel.session import get_shuffle_partitions

_MAX_STEPS = 200
_TOLERANCE = 1e-11

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_per_source(
    counts: DataFrame,
    fit_fn: Callable[[np.ndarray], np.ndarray],
    output_cols: list[str],
) -> DataFrame:
    """Apply `fit_fn` to each source's rows in parallel and return its results as `output_cols`.

    `fit_fn` receives all columns except `lead_source` as a matrix of doubles. NaN represents null in both its
    input and output. Rows are sorted first, so the result doesn't depend on shuffle order.
    """
    input_cols = [name for name in counts.columns if name != "lead_source"]

    def fit_source(table: pa.Table) -> pa.Table:
        matrix = np.column_stack(
            [table[name].to_numpy() for name in input_cols]
        ).astype(float)
        results = pa.array(
            fit_fn(matrix[np.lexsort(matrix.T)]), pa.float64(), from_pandas=True
        )
        columns = {name: results.slice(i, 1) for i, name in enumerate(output_cols)}
        return pa.table({"lead_source": table["lead_source"].slice(0, 1), **columns})

    schema = ", ".join(
        ["lead_source STRING", *(f"{name} DOUBLE" for name in output_cols)]
    )
    # The data is small but each fit is expensive, so repartition explicitly to stop AQE coalescing it into one task.
    repartitioned = counts.repartition(
        get_shuffle_partitions(counts.sparkSession), "lead_source"
    )
    return repartitioned.groupBy("lead_source").applyInArrow(fit_source, schema)


def fit_logistic(
    features: np.ndarray,
    trials: np.ndarray,
    successes: np.ndarray,
    prior: np.ndarray | float = 0.0,
    l2_penalty: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit logistic regression weights to `successes` out of `trials` for each row of `features`.

    Each weight is shrunk toward its `prior` with ridge strength `l2_penalty`. Without a penalty, the caller must
    ensure that a finite maximum-likelihood estimate exists. Uses Newton's method with step halving, and raises
    ArithmeticError if the fit doesn't converge.
    """
    penalty = np.zeros(features.shape[1]) + l2_penalty
    weights = np.zeros(features.shape[1]) + prior

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        log_loss = successes @ np.logaddexp(0, -log_odds) + (
            trials - successes
        ) @ np.logaddexp(0, log_odds)
        return log_loss + penalty @ (candidate - prior) ** 2 / 2

    for _ in range(_MAX_STEPS):
        log_odds = features @ weights
        p_success = np.exp(-np.logaddexp(0, -log_odds))
        p_failure = np.exp(-np.logaddexp(0, log_odds))
        gradient = features.T @ (
            successes * p_failure - (trials - successes) * p_success
        ) - penalty * (weights - prior)
        hessian = (features.T * (trials * p_success * p_failure)) @ features + np.diag(
            penalty
        )
        step = np.linalg.lstsq(hessian, gradient, rcond=0)[0]
        max_loss = compute_loss(weights) * (1 + _TOLERANCE)
        while compute_loss(weights + step) > max_loss:
            step /= 2
        weights = weights + step
        if np.abs(step).max() <= _TOLERANCE * (1 + np.abs(weights).max()):
            return weights
    raise ArithmeticError(
        f"the logistic fit did not converge within {_MAX_STEPS} steps"
    )
