"""Tests comparing models with brute-force reference implementations, and with baselines on holdout leads."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, groupby, pairwise, product

import numpy as np
import pandas as pd
import pytest

from leadfunnel.models import logistic
from leadfunnel.models.buckets import learned_response_buckets
from leadfunnel.models.budget import channel_budget_reallocation
from leadfunnel.models.conversion import ConversionModel, score_leads
from leadfunnel.models.deal_value import estimate_deal_values
from leadfunnel.models.forecast import lead_volume_forecast
from leadfunnel.models.open_deals import open_deal_forecast
from leadfunnel.models.response_decay import response_decay_fit
from leadfunnel.queries import all_queries, estimates
from leadfunnel.queries.estimates import HOLDOUT_FROM
from leadfunnel.schema import HISTORY, LEADS
from leadfunnel.sources.tables import read_leads
from tests.comparison import run_sql, get_reference_sql, collect_tuples
from tests.rows import add_file, day, make_history_entries, frame, lead


@pytest.fixture(scope="module")
def many_leads(spark, large_sample_dir):
    return read_leads(spark, str(large_sample_dir))


def leads_to_pandas(leads_df) -> pd.DataFrame:
    pdf = (
        leads_df.toArrow()
        .to_pandas()
        .astype({"response_hours": float, "deal_value": float})
    )
    return pdf.assign(
        won=pdf["converted"] == "Yes", holdout=pdf["date_created"] >= HOLDOUT_FROM
    )


def make_leads_from_counts(source: str, *groups: tuple) -> list[dict]:
    """Build lead rows from (response hours, won count, lost count) tuples."""
    return [
        lead("L", source, hours, 1 if n < won else None)
        for hours, won, lost in groups
        for n in range(won + lost)
    ]


def area_under_curve(scores: pd.Series, won: pd.Series) -> float:
    return (scores.rank()[won].mean() - (won.sum() + 1) / 2) / (~won).sum()


def log_loss(buckets) -> float:
    return -sum(
        n * math.log(n / total)
        for total, won in buckets
        for n in (won, total - won)
        if n
    )


@pytest.mark.parametrize(
    "name",
    [name for name, query in all_queries().items() if not get_reference_sql(query)],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert all_queries()[name](spark, str(empty_dir)).collect() == []


def test_conversion_model_outperforms_baseline_on_holdout(many_leads, output):
    scores = (
        score_leads(many_leads, HOLDOUT_FROM, output)
        .select("lead_id", "score")
        .toArrow()
        .to_pandas()
    )
    leads = leads_to_pandas(many_leads).merge(scores, validate="one_to_one")
    leads["band"] = np.searchsorted([1, 4, 24, np.inf], leads["response_hours"])
    training = leads[~leads["holdout"]]
    baseline_rates = (
        training.groupby(["lead_source", "band"])["won"].mean().rename("baseline")
    )
    holdout = leads[leads["holdout"]].join(baseline_rates, on=["lead_source", "band"])
    model_auc = area_under_curve(holdout["score"], holdout["won"])
    baseline_auc = area_under_curve(
        holdout["baseline"].fillna(training["won"].mean()), holdout["won"]
    )

    assert len(leads) == many_leads.count() and leads["score"].between(0, 1).all()
    assert model_auc > baseline_auc
    assert training["score"].mean() == pytest.approx(training["won"].mean(), abs=0.001)
    reported_auc = dict(collect_tuples(output.read("quality").select("scorer", "auc")))
    assert reported_auc == pytest.approx({"model": model_auc, "baseline": baseline_auc})


def test_scoring_avoids_holdout_leakage_and_handles_unseen_sources(spark, output):
    training_rows = make_leads_from_counts(
        "Referral", (0.5, 8, 2), (30, 1, 9), (None, 0, 3), (-2, 1, 0)
    )

    def collect_scores(holdout_value):
        holdout_rows = [
            lead(name, name, None, holdout_value, date_created=HOLDOUT_FROM)
            for name in ("Referral", "Unseen")
        ]
        scored_df = score_leads(
            frame(spark, LEADS, training_rows + holdout_rows), HOLDOUT_FROM, output
        )
        return sorted(collect_tuples(scored_df.select("lead_id", "score")))

    scores_if_lost = collect_scores(None)
    assert scores_if_lost == collect_scores(100) and all(
        0 < score < 1 for _, score in scores_if_lost
    )
    new_leads_df = frame(
        spark, LEADS, [lead("FAST", "Unseen", 0.5), lead("SLOW", "Unseen", "99999.9")]
    )
    score_by_lead = dict(
        collect_tuples(
            ConversionModel(output).score(new_leads_df).select("lead_id", "score")
        )
    )
    assert score_by_lead["FAST"] > 0.5 > score_by_lead["SLOW"]


def test_predictions_are_null_without_training_data(spark, output):
    leads_df = frame(spark, LEADS, [lead("L1", value=100, date_created=HOLDOUT_FROM)])
    assert collect_tuples(score_leads(leads_df, HOLDOUT_FROM, output)) == [
        ("L1", True, True, None)
    ]
    assert collect_tuples(estimate_deal_values(leads_df, HOLDOUT_FROM, output)) == [
        ("L1", "holdout", 100, None)
    ]


def test_deal_value_model_is_on_par_with_baseline_on_holdout(many_leads, output):
    predictions = (
        estimate_deal_values(many_leads, HOLDOUT_FROM, output)
        .drop("deal_value")
        .toArrow()
        .to_pandas()
    )
    deals = (
        leads_to_pandas(many_leads)
        .query("won")
        .merge(predictions, how="outer", validate="one_to_one")
    )
    split = np.where(
        deals["deal_value"] > 0,
        np.where(deals["holdout"], "holdout", "train"),
        "missing",
    )
    assert (deals["split"] == split).all() and (deals["estimated_value"] > 0).all()

    holdout = deals[split == "holdout"]
    medians = holdout["lead_source"].map(
        deals[split == "train"].groupby("lead_source")["deal_value"].median()
    )
    model_error, baseline_error = (
        np.log(v / holdout["deal_value"]).abs().mean()
        for v in (holdout["estimated_value"], medians)
    )
    assert model_error <= 1.005 * baseline_error
    assert collect_tuples(output.read("quality")) == [
        pytest.approx((len(holdout), model_error, baseline_error), rel=1e-9)
    ]


def test_baseline_medians_are_exact_for_large_deal_values(spark, output):
    values_by_source = {
        "A": [1_234_499] * 3,
        "B": [7, 999_999, 3_000_001, 999_999_999_999],
    }
    rows = [
        lead(f"{source}{n}", source, value=v)
        for source, values in values_by_source.items()
        for n, v in enumerate(values)
    ]
    rows += [
        lead(s, s, value=v, date_created=HOLDOUT_FROM)
        for s, v in [("A", 1_234_499), ("B", 2_000_000)]
    ]
    estimate_deal_values(frame(spark, LEADS, rows), HOLDOUT_FROM, output)
    assert output.read("quality").first().baseline_error == 0


def test_fit_logistic_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        logistic.fit_logistic(np.ones((1, 1)), np.array([1000.0]), np.array([1.0]))


def test_single_deal_source_estimate_shrinks_toward_other_sources(spark, output):
    rows = [
        lead(f"L{n}", "Large", value=value)
        for n, value in enumerate([500, 1000, 1000, 1000, 2000])
    ]
    rows += [lead("ONE", "Small", value=4000), lead("NEW", "Unseen", None, value=-1)]
    estimates_df = estimate_deal_values(frame(spark, LEADS, rows), HOLDOUT_FROM, output)
    estimate_by_lead = dict(
        collect_tuples(estimates_df.select("lead_id", "estimated_value"))
    )
    assert (estimate_by_lead["L0"], estimate_by_lead["NEW"]) == pytest.approx(
        (1000, 1000), rel=1e-3
    )
    assert 1100 < estimate_by_lead["ONE"] < 3900


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_backtest_outperforms_weekday_mean_baseline(spark, request, tables):
    leads_df = read_leads(spark, str(request.getfixturevalue(tables)))
    daily_counts = Counter(
        {
            row[:2]: row[2]
            for row in leads_df.groupBy("lead_source", "date_created").count().collect()
        }
    )
    last_day = max(created for _, created in daily_counts)
    rows = lead_volume_forecast(leads_df).collect()
    days = [last_day + timedelta(offset) for offset in range(-27, 29)]
    assert sorted(row[:2] for row in rows) == sorted(
        product({source for source, _ in daily_counts}, days)
    )

    model_error = baseline_error = 0
    for source, forecast_date, is_backtest, actual, forecast in rows:
        assert is_backtest == (forecast_date <= last_day) and forecast >= 0
        assert actual == (daily_counts[source, forecast_date] if is_backtest else None)
        if is_backtest:
            lookback_days = [days[0] - timedelta(lag) for lag in range(1, 57)]
            baseline_error += abs(
                sum(
                    daily_counts[source, d]
                    for d in lookback_days
                    if d.weekday() == forecast_date.weekday()
                )
                / 8
                - actual
            )
            model_error += abs(forecast - actual)
    assert model_error < baseline_error


def test_backtest_avoids_leakage_and_ignores_single_outlier(spark):
    daily_counts = {offset: 2 if offset < 56 else 5 for offset in range(84)} | {30: 500}
    rows = [
        lead("L", date_created=day(offset))
        for offset, count in daily_counts.items()
        for _ in range(count)
    ]
    forecast_df = lead_volume_forecast(
        frame(spark, LEADS, [*rows, lead("OLD", "Gone", date_created=date(1900, 1, 1))])
    )
    for row in forecast_df.collect():
        if row.lead_source == "Gone":
            assert row.forecast_leads == 0
        else:
            assert (
                row.forecast_leads == pytest.approx(2)
                if row.is_backtest
                else 3.5 < row.forecast_leads < 5
            )


def assert_zero_likelihood_gradient(fit, leads: pd.DataFrame) -> None:
    training = leads[
        (leads["lead_source"] == fit.lead_source) & (leads["response_hours"] >= 0)
    ]
    assert (fit.leads_used, fit.won) == (len(training), training["won"].sum())
    log_delay = np.log2(1 + training["response_hours"])
    log_odds = math.log(fit.base_odds) + math.log(fit.odds_ratio) * log_delay
    residuals = training["won"] - np.exp(-np.logaddexp(0, -log_odds))
    assert (residuals.sum(), residuals @ log_delay) == pytest.approx((0, 0), abs=1e-7)


def test_decay_fit_maximizes_likelihood(spark, sample_dir):
    leads_df = read_leads(spark, str(sample_dir))
    fits = response_decay_fit(leads_df).where("base_odds IS NOT NULL").collect()
    leads_pdf = leads_to_pandas(leads_df)
    assert len(fits) >= 5
    for fit in fits:
        assert_zero_likelihood_gradient(fit, leads_pdf)


def test_decay_fit_requires_minimum_sample_size_and_class_overlap(spark):
    rows = [
        *make_leads_from_counts(
            "Halving", (0, 10, 5), (1, 10, 10), (-1, 3, 0), (None, 0, 3)
        ),
        *make_leads_from_counts(
            "Barely mixed", (0, 200, 0), (1, 0, 1), ("1.1", 1, 0), ("99999.9", 0, 200)
        ),
        *make_leads_from_counts("Touching", (0, 20, 0), (1, 5, 5), (3, 0, 20)),
        *make_leads_from_counts("All won", (0, 20, 0), (1, 20, 0)),
        *make_leads_from_counts("Too few", (0, 9, 5), (1, 5, 10)),
        *make_leads_from_counts("Untimed", (None, 20, 20)),
    ]
    leads_df = frame(spark, LEADS, rows)
    fits = {fit.lead_source: fit for fit in response_decay_fit(leads_df).collect()}
    assert fits.pop("Halving")[1:] == pytest.approx((35, 20, 2, 0.5))
    assert_zero_likelihood_gradient(fits.pop("Barely mixed"), leads_to_pandas(leads_df))
    assert fits["Untimed"][1:3] == (0, 0)
    assert [fit[3:] for fit in fits.values()] == [(None, None)] * 4


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_learned_buckets_are_no_worse_than_any_quantile_split(spark, request, tables):
    leads_df = read_leads(spark, str(request.getfixturevalue(tables)))
    responded = (
        leads_to_pandas(leads_df)
        .dropna(subset="response_hours")
        .sort_values("response_hours")
    )
    hours = responded["response_hours"].to_numpy()
    won = responded["won"].to_numpy()

    def count_by_bucket(edges) -> list[tuple]:
        return [
            (len(bucket), bucket.sum())
            for bucket in np.split(won, np.searchsorted(hours, edges, side="right"))
        ]

    buckets = learned_response_buckets(leads_df).collect()
    assert [row.bucket_order for row in buckets] == [1, 2, 3, 4] and buckets[
        -1
    ].upper_hours is None
    counts = [(row.leads, row.converted) for row in buckets]
    assert counts == count_by_bucket([float(row.upper_hours) for row in buckets[:-1]])
    quantiles = sorted(
        {hours[math.ceil(k * len(hours) / 20) - 1] for k in range(1, 20)}
    )
    assert (
        log_loss(counts)
        <= min(log_loss(count_by_bucket(edges)) for edges in combinations(quantiles, 3))
        + 1e-9
    )


@pytest.mark.parametrize("crowded", [0, 1, 2, 3])
def test_four_distinct_response_times_yield_four_buckets_despite_skew(spark, crowded):
    leads_df = frame(
        spark,
        LEADS,
        make_leads_from_counts(
            "Any", *[(hours, 0, 9000 if hours == crowded else 1) for hours in range(4)]
        ),
    )
    assert [
        row.upper_hours for row in learned_response_buckets(leads_df).collect()
    ] == [0, 1, 2, None]


def test_three_distinct_response_times_yield_no_buckets(spark):
    leads_df = frame(
        spark,
        LEADS,
        make_leads_from_counts("Any", (1, 2, 2), (2, 2, 2), (3, 2, 2), (None, 2, 2)),
    )
    assert learned_response_buckets(leads_df).collect() == []


def compute_reference_close_probabilities(data_dir) -> dict[tuple, tuple]:
    """Count each lead's stage transitions in Python, then iterate each source's Markov chain to convergence."""
    paths_sql = """
        SELECT lead_source, list(stage_order ORDER BY entry_date, stage_order) AS orders
        FROM sales_leads JOIN lead_stage_history USING (lead_id)
        WHERE stage_order BETWEEN 1 AND 5 GROUP BY lead_id, lead_source
    """
    transition_counts = defaultdict(Counter)
    lead_counts = Counter()
    for row in run_sql(paths_sql, data_dir).to_pylist():
        path = [order for order, _ in groupby(row["orders"])]
        path = path[: path.index(5) + 1] if 5 in path else [*path, "lost"]
        lead_counts.update({(row["lead_source"], order) for order in path[:-1]})
        for origin, target in set(pairwise(path)):
            transition_counts[row["lead_source"], origin][target] += 1
    close_probability = defaultdict(float)
    for _, ((source, origin), transitions) in product(
        range(2000), transition_counts.items()
    ):
        expected_closes = sum(
            n * (1 if target == 5 else close_probability[source, target])
            for target, n in transitions.items()
        )
        close_probability[source, origin] = expected_closes / transitions.total()
    return {
        key: (lead_count, close_probability[key])
        for key, lead_count in lead_counts.items()
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_close_probabilities_match_reference_markov_chain(spark, request, tables):
    data_dir = str(request.getfixturevalue(tables))
    expected = {
        key: pytest.approx(row, rel=1e-9, abs=0)
        for key, row in compute_reference_close_probabilities(data_dir).items()
    }
    assert {
        row[:2]: row[2:]
        for row in estimates.stage_close_probability(spark, data_dir).collect()
    } == expected


def test_stage_cycle_that_never_closes_has_zero_probability(spark, tmp_path):
    add_file(tmp_path, LEADS, [lead("LOOP"), lead("WON")])
    cycle_entries = [
        ("LOOP", order, days) for days, order in enumerate([1, 2, 1, 2, 2])
    ]
    add_file(
        tmp_path,
        HISTORY,
        make_history_entries(
            *cycle_entries, ("WON", 4, 0), ("WON", 5, 1), ("WON", 1, 2)
        ),
    )
    probabilities_df = estimates.stage_close_probability(spark, str(tmp_path)).drop(
        "lead_source"
    )
    assert sorted(collect_tuples(probabilities_df)) == [
        (1, 1, 0.0),
        (2, 1, 0.0),
        (4, 1, 1.0),
    ]


def test_open_deal_forecast_includes_only_active_leads(spark):
    lead_rows = [
        lead("WON", value=800),
        lead("MOVING"),
        lead("ALSO"),
        lead("STALLED"),
        lead("UNPROVEN", "New"),
    ]
    stage_entries = [
        ("WON", 4, 0),
        ("WON", 5, 9),
        ("MOVING", 4, 70),
        ("ALSO", 4, 100),
        ("STALLED", 4, 69),
    ]
    history_df = frame(
        spark,
        HISTORY,
        make_history_entries(*stage_entries, ("UNPROVEN", 1, 99), ("ORPHAN", 4, 99)),
    )
    forecast_df = open_deal_forecast(frame(spark, LEADS, lead_rows), history_df)
    assert sorted(collect_tuples(forecast_df)) == [
        ("New", 1, 1, None, None),
        ("Referral", 4, 2, 1.0, 800.0),
    ]


@pytest.mark.parametrize("newcomers", [1, 50])
def test_recent_stage_entries_do_not_lower_close_probability(spark, newcomers):
    new_lead_ids = [f"N{n}" for n in range(newcomers)]
    leads_df = frame(
        spark,
        LEADS,
        [lead("WON", value=800), lead("STALLED"), *map(lead, new_lead_ids)],
    )
    stage_entries = [
        ("WON", 4, 0),
        ("WON", 5, 9),
        ("STALLED", 4, 0),
        *((lead_id, 4, 100) for lead_id in new_lead_ids),
    ]
    forecast = open_deal_forecast(
        leads_df, frame(spark, HISTORY, make_history_entries(*stage_entries))
    ).first()
    assert forecast.expected_closes / forecast.open_leads == 0.5


@pytest.mark.parametrize(
    ("revenues", "costs"),
    [
        ((90_000, 100_000, 140_000), (1, 1, 1)),
        ((90_000, 0, 0), (1, 1, 1)),
        ((50_000, 90_000, 99_000), (3, 1, 0.5)),
    ],
)
def test_budget_reallocation_matches_grid_search_optimum(spark, revenues, costs):
    lead_counts = {"A": 2, "B": 3, "C": 5}
    rows = [
        lead("L", source, value=revenue if n == 0 else None)
        for (source, count), revenue in zip(lead_counts.items(), revenues)
        for n in range(count)
    ]
    recommendations = channel_budget_reallocation(
        frame(spark, LEADS, rows), dict(zip(lead_counts, costs))
    ).collect()
    assert sum(
        float(row.recommended_share_pct) for row in recommendations
    ) == pytest.approx(100, abs=0.02)
    assert all(abs(row.budget_change_pct) <= 30 for row in recommendations)

    spend = np.array(list(lead_counts.values())) * costs
    a, b = np.meshgrid(*[np.linspace(0.7, 1.3, 601)] * 2)
    c = (spend.sum() - a * spend[0] - b * spend[1]) / spend[2]
    gains = sum(
        revenue * (np.sqrt(factor.clip(0)) - 1)
        for revenue, factor in zip(revenues, (a, b, c))
    )
    max_gain = gains[(c >= 0.7) & (c <= 1.3)].max()
    assert sum(
        float(row.expected_revenue_change) for row in recommendations
    ) == pytest.approx(max_gain, abs=5)


def test_budget_is_unchanged_without_revenue(spark):
    leads_df = frame(
        spark, LEADS, [lead("L1", "A"), lead("L2", "B"), lead("L3", "B", value=-5)]
    )
    assert [
        row.budget_change_pct for row in channel_budget_reallocation(leads_df).collect()
    ] == [0, 0]
