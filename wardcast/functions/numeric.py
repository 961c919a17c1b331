"""Numeric expressions that treat null and NaN as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when


def is_not_null_or_nan(col_name: str) -> Column:
    """Return true if the value is neither null nor NaN."""
    return expr(f"{col_name} IS NOT NULL AND NOT isnan({col_name})")


def is_finite(col_name: str) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(col_name) < float("inf")


def clip(
    value: Column, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip a value to a range. Nulls are preserved, whereas ``least`` and ``greatest`` would return the bound."""
    if lower is not None:
        value = when(value < lower, lower).otherwise(value)
    if upper is not None:
        value = when(value > upper, upper).otherwise(value)
    return value


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def stable_mean(col_name: str) -> Column:
    """Compute a group's mean, with no rounding error when all values are equal."""
    return expr(
        f"if(min({col_name}) = max({col_name}), min({col_name}), avg({col_name}))"
    )


def stable_std(col_name: str) -> Column:
    """Compute a group's sample standard deviation: null for one value, exactly 0 for several equal values."""
    return expr(
        f"if(count({col_name}) > 1 AND min({col_name}) = max({col_name}), 0, stddev_samp({col_name}))"
    )
