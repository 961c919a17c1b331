"""Median imputation, feature scaling and class weighting, each fitted on training rows only."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    transform,
    when,
)

from wardcast.functions.arrays import evaluate_once
from wardcast.functions.lengths import CLASS_NAMES
from wardcast.functions.literals import array_literal
from wardcast.operators.quantiles import coarse_bucket

_FEATURE_PARTITION_CLAUSE = "PARTITION BY held_out, position"


@dataclass(frozen=True)
class FeatureScale:
    """A feature's training median, and its mean and population standard deviation after median imputation."""

    median: float
    mean: float
    deviation: float

    @property
    def unit(self) -> float:
        """The scaling divisor: the standard deviation, or 1 for a constant feature, which is only centred."""
        return self.deviation or 1.0


@dataclass(frozen=True)
class Scaling:
    """Fitted scaling parameters by feature position. Features that are all null in training are omitted."""

    n_rows: int
    scales: Mapping[int, FeatureScale]

    def usable(self, positions: Sequence[int]) -> tuple[int, ...]:
        """Return the ``positions`` with at least one non-null training value."""
        return tuple(position for position in positions if position in self.scales)

    def varying(self, positions: Sequence[int]) -> tuple[int, ...]:
        """Return the ``positions`` with non-zero variance in training."""
        return tuple(
            position
            for position in self.usable(positions)
            if self.scales[position].deviation > 0
        )

    def filled(self, positions: Sequence[int]) -> Column:
        """Return the median-imputed features at ``positions`` as an array of doubles."""
        return self._apply(positions, _impute_median)

    def standardised(self, positions: Sequence[int]) -> Column:
        """Return the features at ``positions``, median-imputed and standardised."""
        return self._apply(
            positions,
            lambda value, scale: (_impute_median(value, scale) - scale["mean"])
            / scale["unit"],
        )

    def _apply(
        self, positions: Sequence[int], transform_fn: Callable[[Column, Column], Column]
    ) -> Column:
        params = {
            p: {"median": s.median, "mean": s.mean, "unit": s.unit}
            for p, s in self.scales.items()
        }
        entries = [
            {"position": position, **params.get(position, {})} for position in positions
        ]
        scales = array_literal(
            entries, "struct<position: int, median: double, mean: double, unit: double>"
        )
        return evaluate_once(
            col("features"),
            lambda values: transform(
                scales,
                lambda scale: transform_fn(get(values, scale["position"]), scale),
            ),
        )


def _impute_median(value: Column, scale: Column) -> Column:
    return coalesce(value, scale["median"])


def fit_scaling(df: DataFrame) -> Scaling:
    """Fit exact medians, means and standard deviations on the ``features`` of all rows."""
    return fit_scalings(df)[None]


def fit_scalings(df: DataFrame, folds: int = 0) -> dict[int | None, Scaling]:
    """Fit one scaling on all rows, keyed by None, and one on the training set of each held-out ``fold``.

    MLlib's ``Imputer`` approximates the median, and Spark's exact ``median`` holds all of a feature's distinct
    values in one task. Instead, a first scan builds a coarse histogram to locate the median buckets. A second
    scan also counts the distinct values within those buckets, which is enough to compute the exact median.
    Both scans are shared by all folds, and their shuffle size is bounded by the floating-point format. One row
    per training set and feature is collected to the driver.
    """
    values = df.selectExpr(
        "fold" if folds else "0 AS fold", "posexplode(features) AS (position, value)"
    )
    bucketed = values.withColumn("cell", coarse_bucket("value"))
    in_median_bucket = array_contains(
        get(_median_buckets(bucketed, folds), "position"), col("cell")
    )
    bucket_stats = bucketed.groupBy(
        "fold", "position", "cell", when(in_median_bucket, col("value"))
    ).agg(
        expr("count(*) AS n_rows"),
        expr("count(value) AS n"),
        expr("min(value) AS lowest"),
        expr("max(value) AS highest"),
        expr("avg(value) AS mean"),
        expr("var_pop(value) AS variance"),
    )
    feature_stats = _summarise_features(
        _expand_to_training_sets(bucket_stats, folds)
    ).collect()

    def build_scaling(held_out: int | None) -> Scaling:
        stats = sorted(
            (row for row in feature_stats if row.held_out == held_out),
            key=lambda row: row.position,
        )
        return Scaling(
            stats[0].n_rows if stats else 0,
            {row.position: _scale_after_imputation(row) for row in stats if row.n},
        )

    return {held_out: build_scaling(held_out) for held_out in (None, *range(folds))}


def _expand_to_training_sets(fold_stats: DataFrame, folds: int) -> DataFrame:
    """Replicate each fold's aggregates for every training set that includes it, identified by ``held_out``."""
    replicated = fold_stats.withColumn(
        "held_out", explode(array_literal([None, *range(folds)], "int"))
    )
    return replicated.filter("held_out IS DISTINCT FROM fold")


def _median_buckets(bucketed: DataFrame, folds: int) -> Column:
    """Return the buckets containing the upper median of any training set, indexed by feature position."""
    counts = _expand_to_training_sets(
        bucketed.filter("value IS NOT NULL")
        .groupBy("fold", "position", "cell")
        .count(),
        folds,
    )
    is_past_half = expr(
        f"2 * sum(count) OVER ({_FEATURE_PARTITION_CLAUSE} ORDER BY cell) > sum(count) OVER ({_FEATURE_PARTITION_CLAUSE})"
    )
    buckets_df = (
        counts.withColumn("past_half", is_past_half)
        .filter("past_half")
        .groupBy("held_out", "position")
        .min("cell")
    )
    buckets: dict[int, set[int]] = defaultdict(set)
    for _, position, bucket in buckets_df.collect():
        buckets[position].add(bucket)
    return array_literal(
        (sorted(buckets[position]) for position in range(max(buckets, default=0) + 1)),
        "array<int>",
    )


def _summarise_features(bucket_stats: DataFrame) -> DataFrame:
    """Aggregate bucket statistics to one row per training set and feature position.

    If the lower median falls outside the median bucket, it is the maximum of its own bucket.
    """
    cumulative = bucket_stats.selectExpr(
        "*",
        f"sum(n) OVER ({_FEATURE_PARTITION_CLAUSE} ORDER BY highest ROWS UNBOUNDED PRECEDING) AS n_so_far",
        f"sum(n) OVER ({_FEATURE_PARTITION_CLAUSE}) AS n_values",
        f"try_divide(sum(n * mean) OVER ({_FEATURE_PARTITION_CLAUSE}), sum(n) OVER ({_FEATURE_PARTITION_CLAUSE})) AS centre",
    )
    return cumulative.groupBy("held_out", "position").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n) AS n"),
        expr("min(highest) FILTER (WHERE 2 * n_so_far >= n_values) AS lower_middle"),
        expr("min(highest) FILTER (WHERE 2 * n_so_far > n_values) AS upper_middle"),
        expr("max(centre) AS mean"),
        expr(
            "try_divide(sum(n * (variance + power(mean - centre, 2))), sum(n)) AS variance"
        ),
        expr("min(lowest) = max(highest) AS constant"),
    )


def _scale_after_imputation(stats: Row) -> FeatureScale:
    """Derive the post-imputation mean and standard deviation from the observed statistics.

    The imputed feature is a mixture of the observed values and the median, so no further scan is needed.
    """
    median = (stats.lower_middle + stats.upper_middle) / 2
    if stats.constant:
        return FeatureScale(median, median, 0.0)
    observed_fraction = stats.n / stats.n_rows
    mean_offset = stats.mean - median
    variance = (
        observed_fraction * stats.variance
        + observed_fraction * (1 - observed_fraction) * mean_offset**2
    )
    return FeatureScale(median, median + observed_fraction * mean_offset, variance**0.5)


def balanced_weights(counts: Sequence[int]) -> list[float]:
    """Return per-class sample weights that give every non-empty class the same total weight."""
    n_present_classes = sum(count > 0 for count in counts)
    return [
        sum(counts) / (n_present_classes * count) if count else 0.0 for count in counts
    ]


def class_counts(label: Column) -> Column:
    """Return an aggregate expression for the row counts per class, as an array indexed by class code."""
    return array(*[count_if(label == code) for code in range(len(CLASS_NAMES))])


def with_class_weights(df: DataFrame, label: Column) -> DataFrame:
    """Add a ``weight`` column with each row's balanced class weight."""
    (counts,) = df.agg(class_counts(label)).first()
    return df.withColumn("weight", lit(balanced_weights(counts))[label])
