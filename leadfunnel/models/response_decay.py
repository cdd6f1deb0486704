"""Model how conversion odds decay with first-response time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.models.logistic import fit_logistic, fit_per_source
from leadfunnel.operators.totals import aggregate_totals


def response_decay_fit(leads: DataFrame, min_leads: int = 30) -> DataFrame:
    """Fit odds = base_odds * odds_ratio ^ log2(1 + hours) for each source by maximum likelihood.

    `odds_ratio` is the odds multiplier for each doubling of the response time. Null and negative hours are
    excluded. The fit is null for sources with fewer than `min_leads` leads, and when response time perfectly
    separates won from lost leads, since no finite estimate exists in that case.

    Leads are pre-aggregated by response time. The column's type allows a million distinct values, which
    bounds the memory needed to fit one source.
    """

    def fit_decay(counts: np.ndarray) -> np.ndarray:
        delay, trials, wins = counts[~np.isnan(counts[:, 0])].T
        won_delay = delay[wins > 0]
        lost_delay = delay[wins < trials]
        has_overlap = (
            won_delay.size
            and lost_delay.size
            and won_delay.max() > lost_delay.min()
            and won_delay.min() < lost_delay.max()
        )
        odds_params = [np.nan, np.nan]
        if has_overlap and trials.sum() >= min_leads:
            # Centering on the overlap keeps the fit well conditioned when the classes are nearly separable.
            center = (
                max(won_delay.min(), lost_delay.min())
                + min(won_delay.max(), lost_delay.max())
            ) / 2
            intercept, slope = fit_logistic(
                np.column_stack([np.ones_like(delay), delay - center]), trials, wins
            )
            odds_params = np.exp([intercept - slope * center, slope])
        return np.array([trials.sum(), wins.sum(), *odds_params])

    totals_by_hours = aggregate_totals(
        leads,
        "lead_source",
        F.expr("if(response_hours >= 0, response_hours, NULL) AS hours"),
    )
    fits = fit_per_source(
        totals_by_hours.selectExpr(
            "lead_source", "log2(1 + hours) AS delay", "n_leads", "n_won"
        ),
        fit_decay,
        ["leads_used", "won", "base_odds", "odds_ratio"],
    )
    return fits.withColumns(
        {name: F.col(name).cast("bigint") for name in ("leads_used", "won")}
    )
