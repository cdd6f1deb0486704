"""Test column expressions against exact arithmetic and plain Python reference results."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from leadfunnel.functions.arithmetic import money_sum, percent, product_of_ratios, ratio
from leadfunnel.functions.dates import month_label, utc_date, truncate_to_utc_hour
from leadfunnel.functions.labels import response_bucket, standard_spelling
from leadfunnel.functions.stages import parse_stage, stage_name
from leadfunnel.schema import MONEY, MONEY_TOTAL, SOURCES, STAGES
from tests.comparison import collect_tuples
from tests.rows import minute


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**places)


def apply_column_function(spark, function, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_percent_is_exact_at_and_near_rounding_ties(spark):
    large_denominator = 2 * 10**13
    pairs = [(23, 80), (-23, 80), (23, -80), (1, 2000), (0, 7)]
    pairs += [
        (large_denominator * 2875 // 10000 + delta, large_denominator)
        for delta in (-1, 0, 1)
    ]
    result_df = spark.createDataFrame(pairs, "a BIGINT, b BIGINT").selectExpr(
        percent("a", "b")
    )
    assert [row[0] for row in result_df.collect()] == [
        round_half_away_from_zero(Fraction(100 * a, b), 1) for a, b in pairs
    ]


def test_division_by_zero_or_null_returns_null(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (None, 1)], "a BIGINT, b BIGINT")
    result_df = df.selectExpr(
        ratio("a", "b", MONEY), product_of_ratios("a", "b", "a", "b", MONEY)
    )
    assert collect_tuples(result_df) == [(None, None)] * 3


def test_product_of_ratios_is_exact_beyond_38_digits(spark):
    rng = random.Random(3)
    cases = [(1, 2, 1, 1), (-1, 2, 1, 1), (1, 3, -3, 2), (0, 5, 9, 2)]
    cases += [
        (
            rng.randint(-(10**23), 10**23),
            10**12 + n,
            rng.randint(-(10**17), 10**17),
            10**11 + n,
        )
        for n in range(200)
    ]
    df = spark.createDataFrame(
        [(Decimal(a), b, Decimal(c), d) for a, b, c, d in cases],
        "a DECIMAL(38, 0), b BIGINT, c DECIMAL(22, 0), d BIGINT",
    )
    results = df.selectExpr(
        product_of_ratios("a", "b", "c", "d", MONEY_TOTAL)
    ).collect()
    assert [row[0] for row in results] == [
        round_half_away_from_zero(Fraction(a * c, b * d), 0) for a, b, c, d in cases
    ]


def test_money_sum_does_not_overflow_beyond_bigint_range(spark):
    num_rows, max_amount = 20_000_000, 999_999_999_999
    amounts_df = spark.range(num_rows).selectExpr(
        f"CAST(if(id = 0, -1234567, {max_amount}) AS DECIMAL(12, 0)) AS amount"
    )
    assert (
        amounts_df.selectExpr(money_sum("amount")).first()[0]
        == (num_rows - 1) * max_amount - 1234567
    )


def test_response_bucket_upper_bounds_are_inclusive(spark):
    expected_buckets = {
        "-3": "0–1 hr",
        "1": "0–1 hr",
        "1.1": "1–4 hrs",
        "4": "1–4 hrs",
        "24": "4–24 hrs",
        "24.1": "24+ hrs",
    }
    hours = [*map(Decimal, expected_buckets), None]
    assert apply_column_function(spark, response_bucket, hours, "DECIMAL(6, 1)") == [
        *expected_buckets.values(),
        None,
    ]


def test_standard_spelling_trims_and_splits_on_ascii_spaces_only(spark):
    cases = {
        "  sOCIAL mEDIA ": "Social Media",
        "e-mail  o'neil": "E-mail  O'neil",
        "paid\xa0ADS\xa0": "Paid\xa0ads\xa0",
        "ǆungla ÉTÉ": "ǅungla Été",
        "ΟΔΟΣ 3RD": "Οδος 3rd",
        "  ": None,
        None: None,
    }
    assert apply_column_function(spark, standard_spelling, cases, "STRING") == list(
        cases.values()
    )


def test_known_sources_and_stages_are_already_normalised(spark):
    assert apply_column_function(
        spark, standard_spelling, SOURCES + STAGES, "STRING"
    ) == list(SOURCES + STAGES)


def test_parse_stage_is_case_insensitive(spark):
    cases = {
        " DEAL closed ": "Deal Closed",
        "lead generated": "Lead Generated",
        "Deal  Closed": None,
        None: None,
    }
    assert apply_column_function(
        spark, lambda name: stage_name(parse_stage(name)), cases, "STRING"
    ) == list(cases.values())


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
def test_date_functions_ignore_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    timestamps = [minute(-0.001), minute(0), minute(119.999)]
    assert apply_column_function(spark, utc_date, timestamps, "TIMESTAMP") == [
        date(2024, 12, 31),
        *[date(2025, 1, 1)] * 2,
    ]
    hour_starts = apply_column_function(
        spark,
        lambda ts: F.unix_seconds(truncate_to_utc_hour(ts)),
        timestamps,
        "TIMESTAMP",
    )
    assert hour_starts == [minute(offset).timestamp() for offset in (-60, 0, 60)]
    assert apply_column_function(
        spark, month_label, [date(2024, 9, 1), date(2024, 12, 31)], "DATE"
    ) == ["Sep 2024", "Dec 2024"]
