"""Per-concept aggregations over each stay's observation window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from wardcast.functions.numeric import stable_mean, stable_std
from wardcast.functions.times import add_hours
from wardcast.operators.events import window_events
from wardcast.sources.concepts import ConceptMap, EventSource

STATISTICS = ("n", "mean", "min", "max", "std")
STAY_CONCEPT_KEYS = ("icustay_id", "concept")


def _statistic_exprs(column: str) -> list[Column]:
    aggregates = (
        count(column),
        stable_mean(column),
        F.min(column),
        F.max(column),
        stable_std(column),
    )
    return [aggregate.alias(name) for name, aggregate in zip(STATISTICS, aggregates)]


def concept_statistics(
    events: DataFrame, *extra_aggs: Column, keys: Sequence[str] = STAY_CONCEPT_KEYS
) -> DataFrame:
    """Compute ``n``, ``mean``, ``min``, ``max``, sample ``std`` and any extra aggregates per stay and concept."""
    return events.groupBy(*keys).agg(*_statistic_exprs("valuenum"), *extra_aggs)


def aggregate_by_window(
    events: DataFrame,
    stays: DataFrame,
    source: EventSource,
    concepts: ConceptMap,
    window_hours: Sequence[int],
) -> DataFrame:
    """Compute ``concept_statistics`` for multiple windows in a single scan and aggregation.

    Windows that extend past a stay's discharge (``outtime``) are excluded for that stay.
    """

    def value_in_window(hours: int) -> Column:
        window_end = add_hours("intime", hours)
        return when(
            (col("charttime") < window_end) & (window_end <= col("outtime")),
            col("valuenum"),
        )

    window_stats = [
        struct(lit(hours).alias("window_hours"), *_statistic_exprs(f"value_{hours}"))
        for hours in window_hours
    ]
    return (
        window_events(
            events, stays, source, concepts, max(window_hours), carry=("outtime",)
        )
        .withColumns(
            {f"value_{hours}": value_in_window(hours) for hours in window_hours}
        )
        .groupBy(*STAY_CONCEPT_KEYS)
        .agg(array(*window_stats).alias("windows"))
        .select(*STAY_CONCEPT_KEYS, inline("windows"))
        .filter("n > 0")
    )


def merge_statistics(
    partial_stats: DataFrame,
    *extra_aggs: Column,
    keys: Sequence[str] = STAY_CONCEPT_KEYS,
) -> DataFrame:
    """Merge partial ``concept_statistics`` from disjoint event sets without rescanning the events.

    The variance combines within-group and between-group squared deviations (Chan, Golub and LeVeque, 1979),
    which avoids the catastrophic cancellation of raw sums of squares.
    """
    key_window = Window.partitionBy(*keys)
    min_mean, max_mean, n, total = (
        expr(aggregate).over(key_window)
        for aggregate in ("min(mean)", "max(mean)", "sum(n)", "sum(mean * n)")
    )
    squared_deviations = (
        "coalesce(std * std * (n - 1), 0) + n * power(mean - _centre, 2)"
    )
    return (
        partial_stats.withColumn(
            "_centre", when(min_mean == max_mean, min_mean).otherwise(total / n)
        )
        .groupBy(*keys)
        .agg(
            expr("sum(n) AS n"),
            expr("max(_centre) AS mean"),
            expr("min(min) AS min"),
            expr("max(max) AS max"),
            expr(f"sqrt(try_divide(sum({squared_deviations}), sum(n) - 1)) AS std"),
            *extra_aggs,
        )
    )
