"""Exact quantiles without sorting the rows or holding a group in memory.

Spark's ``percentile`` keeps every distinct value of a group in one task. This module uses histogram
refinement instead: it counts rows in coarse buckets, keeps the few buckets that contain a target rank
and recounts them at finer precision. The number of buckets is bounded by the floating-point format, not
by the number of rows, and counts are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import FloatType

from wardcast.functions.numeric import is_not_null_or_nan
from wardcast.operators.joins import join_null_safe
from wardcast.runtime import broadcast_if_small

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A coarse bucket spans 1/64 of a natural-log unit, which is at most 2**18 single-precision values.
BUCKETS_PER_LOG_UNIT = 64
# Upper bound on abs(ln(x)) for every positive, finite single-precision x.
LOG_SHIFT = 104


def coarse_bucket(value_expr: str) -> Column:
    """Return the log-scale bucket index of a single-precision value. Indices preserve value order."""
    magnitude = f"least((ln(abs({value_expr})) + {LOG_SHIFT}) * {BUCKETS_PER_LOG_UNIT}, {2 * LOG_SHIFT * BUCKETS_PER_LOG_UNIT})"
    return expr(f"CAST(signum({value_expr}) * {magnitude} AS int)")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_groups: int | None = None,
) -> DataFrame:
    """Return ``keys``, the count ``n`` and a column per named quantile for each group with a valid value.

    Quantile p is interpolated linearly at position p * (n - 1) of the sorted values. Null and NaN are
    ignored. ``df`` is scanned twice for a single-precision column and three times for any other type.
    Pass ``max_groups``, if known, to skip counting the target buckets before they are broadcast.
    """
    max_buckets = None if max_groups is None else 2 * len(quantiles) * max_groups
    levels = {
        "_coarse": coarse_bucket(f"float({value_col})"),
        "_single": expr(f"float({value_col})"),
    }
    if not isinstance(df.schema[value_col].dataType, FloatType):
        levels["_double"] = expr(f"double({value_col})")
    values = df.filter(is_not_null_or_nan(value_col)).select(
        *keys, *[bucket.alias(name) for name, bucket in levels.items()]
    )

    positions = {
        name: f"((n - 1) * {probability}D)" for name, probability in quantiles.items()
    }
    has_target_rank = " OR ".join(
        _bucket_contains_rank(f"{rounding}({pos})")
        for pos in positions.values()
        for rounding in ("floor", "ceil")
    )

    def filter_target_buckets(counts: DataFrame, level: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys, "_below")
            .orderBy(level)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return counts.withColumn(
            "_below", expr("_below - count") + F.sum("count").over(window)
        ).filter(has_target_rank)

    totals = {"n": F.sum("count").over(Window.partitionBy(*keys)), "_below": lit(0)}
    buckets = filter_target_buckets(
        values.groupBy(*keys, "_coarse").count().withColumns(totals), "_coarse"
    )
    for coarser, finer in pairwise(levels):
        candidates = join_null_safe(
            values,
            broadcast_if_small(buckets.drop("count"), max_buckets),
            [*keys, coarser],
        )
        buckets = filter_target_buckets(
            candidates.groupBy(*keys, "n", "_below", finer).count(), finer
        )

    value_expr = f"double({list(levels)[-1]})"
    return buckets.groupBy(*keys, "n").agg(
        *[_interpolate(value_expr, pos).alias(name) for name, pos in positions.items()]
    )


def _bucket_contains_rank(rank: str) -> str:
    return f"(_below <= {rank} AND {rank} < _below + count)"


def _interpolate(value_expr: str, pos: str) -> Column:
    lower, upper = (
        f"max({value_expr}) FILTER (WHERE {_bucket_contains_rank(rank)})"
        for rank in (f"floor({pos})", f"ceil({pos})")
    )
    return expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({pos} - floor({pos})))"
    )
