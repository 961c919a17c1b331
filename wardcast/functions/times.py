"""Arithmetic on wall-clock timestamps that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, make_dt_interval

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365.25


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero.

    ``timestamp_diff`` would convert both using the session time zone, so daylight saving would affect the result.
    """
    return expr(f"CAST({end} - {start} AS bigint)")


def add_hours(start: str, hours: int | Column) -> Column:
    """Add ``hours`` to the ``start`` timestamp."""
    if isinstance(hours, Column):
        return expr(start) + make_dt_interval(hours=hours)
    return expr(f"{start} + INTERVAL '{int(hours)}' HOUR")


def start_of_day(timestamp: str) -> Column:
    """Truncate a timestamp to midnight; null maps to the epoch. A tumbling window is much faster than a date cast."""
    return expr(
        f"window(coalesce({timestamp}, TIMESTAMP_NTZ '1970-01-01'), '1 day').start"
    )


def age_in_years(birth_date: str, as_of: str) -> Column:
    """Return the age in years at ``as_of``, based on elapsed 24-hour days truncated toward zero."""
    return (elapsed_seconds(birth_date, as_of) / SECONDS_PER_DAY).cast(
        "long"
    ) / DAYS_PER_YEAR
