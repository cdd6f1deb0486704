"""Exact sums and quotients, built as Spark SQL strings for use in both DataFrame code and persistent views.

Floating-point division rounds 23 of 80 to 28.7%, and decimal division would round twice.
These helpers instead use integer division to truncate the quotient one digit past the target scale. That digit
determines the rounding (half away from zero), regardless of the magnitude of the counts.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType

from leadfunnel.schema import MONEY_TOTAL, DECIMAL_1DP

_MILLION = 1_000_000


def money_sum(amount: str) -> str:
    """Return the aggregate sum of integer amounts of up to twelve digits, or null if there are none.

    Millions and remainders are summed separately as bigints. This is twice as fast as summing decimals, and
    neither part can overflow below nine trillion rows.
    """
    millions = to_wide_decimal(f"sum(bigint({amount}) DIV {_MILLION})")
    remainders = f"sum(bigint({amount}) % {_MILLION})"
    return (
        f"CAST({millions} * {_MILLION} + {remainders} AS {MONEY_TOTAL.simpleString()})"
    )


def to_wide_decimal(int_expr: str) -> str:
    """Cast a count or sum to DECIMAL(38, 0), so that multiplying two of them does not overflow."""
    return f"CAST({int_expr} AS DECIMAL(38, 0))"


def ratio(
    numerator: str, denominator: str, result_type: DecimalType = DECIMAL_1DP
) -> str:
    """Return numerator / denominator rounded to `result_type`, or null if the denominator is zero or either is null.

    The numerator must have at most one decimal place.
    """
    scale = result_type.scale + 1
    truncated = f"CAST({numerator} AS DECIMAL(33, 1)) * {10**scale} DIV nullif({denominator}, 0)"
    return f"CAST(({truncated}) * 1E-{scale}BD AS {result_type.simpleString()})"


def wide_ratio(numerator: str, denominator: str, result_type: DecimalType) -> str:
    """Like `ratio`, but for integers whose quotient may overflow a bigint."""
    scale = result_type.scale + 1
    truncated = _decimal_int_div(
        f"{to_wide_decimal(numerator)} * {10**scale}",
        f"nullif({to_wide_decimal(denominator)}, 0)",
    )
    return f"CAST({truncated} * 1E-{scale}BD AS {result_type.simpleString()})"


def percent(part: str, total: str) -> str:
    """Return 100 * part / total, rounded to one decimal place."""
    return ratio(f"100 * ({part})", total)


def product_of_ratios(a: str, b: str, c: str, d: str, result_type: DecimalType) -> str:
    """Return (a / b) * (c / d) rounded to an integer, or null if b or d is zero.

    a * c overflows 38 digits once the counts reach billions, so a is first split into a multiple of b and a
    remainder, and the two parts are multiplied separately.
    """
    b, d = f"nullif({b}, 0)", f"nullif({d}, 0)"
    scaled_c = f"(10 * {to_wide_decimal(c)})"
    quotient_term = f"{_decimal_int_div(to_wide_decimal(a), b)} * {scaled_c}"
    remainder_term = _decimal_int_div(f"{to_wide_decimal(a)} % {b} * {scaled_c}", b)
    tenths = _decimal_int_div(f"{quotient_term} + {remainder_term}", d)
    return f"CAST({tenths} * 0.1BD AS {result_type.simpleString()})"


def _decimal_int_div(dividend: str, divisor: str) -> str:
    """Return the integer quotient as a decimal. Unlike with DIV, the result may exceed the bigint range."""
    return to_wide_decimal(f"(({dividend}) - ({dividend}) % {divisor}) / {divisor}")
