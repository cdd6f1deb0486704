"""Calendar labels, and UTC truncation that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR

# Quarter label, e.g. "Q2", derived from month_num. Defined as a SQL string because a persistent view also uses it.
QUARTER_EXPR = "'Q' || ceil(month_num / 3)"


def month_label(day: Column) -> Column:
    """Format a date as an English month and year, e.g. "Jan 2024"."""
    return F.date_format(day, "MMM yyyy")


def month_number(day: Column) -> Column:
    """Return the month of the year, 1 to 12."""
    return F.month(day).cast("tinyint")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
