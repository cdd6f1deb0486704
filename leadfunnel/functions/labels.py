"""Categorical columns derived per lead: outcome, response speed, response bucket and normalized text."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadfunnel.schema import FAST_HOURS, RESPONSE_EDGES, WON

Hours = int | float | Decimal


def is_won() -> Column:
    """Return whether the lead converted."""
    return F.col("converted") == WON


def format_hours(hours: Hours) -> str:
    """Format a threshold in hours without trailing zeros, for use in labels and as an exact SQL literal."""
    decimal_hours = Decimal(str(hours))
    if not decimal_hours.is_finite() or decimal_hours < 0:
        raise ValueError(f"{hours} is not a number of hours")
    return f"{decimal_hours.normalize():f}"


def is_fast_response(fast_hours: Hours = FAST_HOURS) -> Column:
    """Return whether the lead got a response within `fast_hours`. A null response time evaluates to false."""
    return F.expr(f"coalesce(response_hours <= {format_hours(fast_hours)}, false)")


def segment_speed_labels(fast_hours: Hours = FAST_HOURS) -> tuple[str, str]:
    """Return the (fast, slow) response labels used in segment reports."""
    return (
        f"Fast (≤{format_hours(fast_hours)}hr)",
        f"Slow (>{format_hours(fast_hours)}hr)",
    )


def comparison_speed_labels(fast_hours: Hours = FAST_HOURS) -> tuple[str, str]:
    """Return the (fast, slow) response labels used in the two-way comparison."""
    threshold = f"{format_hours(fast_hours)} {'Hour' if fast_hours == 1 else 'Hours'}"
    return f"Within {threshold}", f"After {threshold}"


def response_speed(is_fast: Column, labels: tuple[str, str]) -> Column:
    """Return the first label where `is_fast` is true, otherwise the second."""
    return F.when(is_fast, labels[0]).otherwise(labels[1]).alias("response_speed")


def response_band(hours: Column, edges: Sequence[Hours] = RESPONSE_EDGES) -> Column:
    """Return the 1-based index of the bucket that `hours` falls in. Upper bounds are inclusive."""
    bucket_expr = F.when(hours > edges[-1], len(edges) + 1)
    for index, edge in enumerate(edges, start=1):
        bucket_expr = bucket_expr.when(hours <= edge, index)
    return bucket_expr


def bucket_labels(edges: Sequence[Hours] = RESPONSE_EDGES) -> list[str]:
    """Return the bucket labels for the given upper bounds, e.g. from `0–1 hr` to `24+ hrs`."""
    if not edges or any(lower >= upper for lower, upper in pairwise(edges)):
        raise ValueError("edges must be one or more rising numbers of hours")
    bounded_labels = (
        f"{format_hours(a)}–{format_hours(b)} {'hr' if b == 1 else 'hrs'}"
        for a, b in pairwise([0, *edges])
    )
    return [*bounded_labels, f"{format_hours(edges[-1])}+ hrs"]


def response_bucket(hours: Column, edges: Sequence[Hours] = RESPONSE_EDGES) -> Column:
    """Return the bucket label for a response time, or null if the response time is null."""
    return F.get(F.lit(bucket_labels(edges)), response_band(hours, edges) - 1)


def standard_spelling(text: Column, usual: Sequence[str] = ()) -> Column:
    """Trim the text and convert it to title case. Blank text becomes null.

    `usual` lists values that are already normalized and can skip the slow case conversion.
    """
    trimmed = F.trim(text)
    return F.when(text.isin(list(usual)), text).when(trimmed != "", F.initcap(trimmed))
