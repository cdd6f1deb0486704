"""Tests that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from leadfunnel.queries import estimates
from tests.comparison import bag, run_sql


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return str(request.getfixturevalue(request.param))


def assert_counts_are_close(estimated, exact) -> None:
    """Assert that the last column is within 5% or 3 leads of the exact count and all other columns are equal."""
    estimated_counts, exact_counts = (
        {row[:-1]: row[-1] for row in bag(result)} for result in (estimated, exact)
    )
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=3)


def assert_is_quantile(value, sorted_values: list, quantile: float) -> None:
    assert value in sorted_values
    assert (
        bisect_left(sorted_values, value) <= (quantile + 0.002) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, value)
        >= (quantile - 0.002) * len(sorted_values) - 1
    )


def get_sorted_values_by_source(column: str, data_dir: str) -> dict[str, list]:
    result = run_sql(
        f"SELECT lead_source, list({column}) AS found FROM sales_leads GROUP BY ALL",
        data_dir,
    )
    return {
        row["lead_source"]: sorted(v for v in row["found"] if v is not None)
        for row in result.to_pylist()
    }


def test_approx_leads_per_stage_and_month_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT stage, date_trunc('month', entry_date)::DATE AS entry_month, count(*), count(DISTINCT lead_id)
        FROM lead_stage_history GROUP BY stage, ROLLUP (entry_month)
    """
    assert_counts_are_close(
        estimates.approx_funnel_reach(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_approx_active_leads_in_trailing_30_days_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT as_of_date, count(*), count(DISTINCT lead_id)
        FROM (SELECT DISTINCT entry_date AS as_of_date FROM lead_stage_history)
        JOIN lead_stage_history ON entry_date BETWEEN as_of_date - 29 AND as_of_date
        GROUP BY ALL
    """
    assert_counts_are_close(
        estimates.approx_active_leads(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_approx_response_percentiles_are_within_tolerance(spark, data_dir):
    hours = get_sorted_values_by_source("response_hours", data_dir)
    rows = estimates.approx_response_percentiles(spark, data_dir).collect()
    assert {row.lead_source: row.responses for row in rows} == {
        source: len(hours[source]) for source in hours
    }
    for source, response_count, *percentiles in rows:
        if not response_count:
            assert percentiles == [None] * 3
            continue
        assert percentiles == sorted(percentiles)
        for value, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            assert_is_quantile(value, hours[source], quantile)


def test_deals_at_or_above_approx_quartile_are_counted_exactly(spark, data_dir):
    deals = {
        source: values
        for source, values in get_sorted_values_by_source(
            "deal_value", data_dir
        ).items()
        if values
    }
    rows = estimates.approx_top_quartile_deals(spark, data_dir).collect()
    assert sorted(row.lead_source for row in rows) == sorted(deals)
    for source, deal_count, cutoff, top_count, revenue in rows:
        assert cutoff == rows[0].cut_value
        assert_is_quantile(
            cutoff, sorted(value for values in deals.values() for value in values), 0.75
        )
        top_values = [value for value in deals[source] if value >= cutoff]
        assert (deal_count, top_count, revenue) == (
            len(deals[source]),
            len(top_values),
            sum(top_values),
        )
