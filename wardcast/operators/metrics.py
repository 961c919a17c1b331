"""Evaluation metrics for length-of-stay (LOS) regression and classification.

Metric functions take a predictions DataFrame and the grouping columns ``by``, so one job evaluates
all forecasters, or all models and folds. Regression predictions have ``actual_days`` and
``predicted_days``; classification predictions have ``actual_class`` and ``predicted_class``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wardcast.functions.lengths import (
    CLASS_THRESHOLDS,
    CLASS_NAMES,
    ClassEdges,
    los_band,
    los_class,
)
from wardcast.functions.numeric import is_finite, ratio_or_zero
from wardcast.operators.joins import join_skew_aware, join_null_safe
from wardcast.operators.quantiles import MEDIAN, exact_quantiles
from wardcast.runtime import checkpoint

_CLASS_CODES = range(len(CLASS_NAMES))
_CLASS_SCORES = ("precision", "recall", "f1")


def with_actuals(
    predictions: DataFrame, thresholds: ClassEdges = CLASS_THRESHOLDS
) -> DataFrame:
    """Add ``actual_days`` and ``actual_class``, derived from the ``los_icu_days`` column."""
    actuals = {
        "actual_days": col("los_icu_days"),
        "actual_class": los_class("los_icu_days", thresholds),
    }
    return predictions.withColumns(actuals)


def join_forecasts_to_actuals(forecasts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Join forecasts to the actual LOS and class, dropping forecasts for stays outside the cohort."""
    actual_los = cohort.select("icustay_id", "los_icu_days")
    return with_actuals(
        join_skew_aware(forecasts, actual_los, ["icustay_id"], spread_by="forecast_id")
    )


def residuals(predictions: DataFrame) -> DataFrame:
    """Filter to finite LOS predictions and add ``residual``, which is positive for an underestimate."""
    valid_df = predictions.filter(is_finite("predicted_days"))
    return valid_df.withColumn("residual", col("actual_days") - col("predicted_days"))


def regression_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute single-pass metrics: ``n``, ``mae``, ``rmse``, ``r2`` and the fractions within 1 and 2 days.

    If the actual LOS is constant, R-squared is 1 for perfect predictions and 0 otherwise.
    """
    abs_error = F.abs("residual")
    mse = avg(abs_error * abs_error)
    is_constant = F.min("actual_days") == F.max("actual_days")
    r2 = 1 - try_divide(mse, var_pop("actual_days"))
    return (
        residuals(predictions)
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            avg(abs_error).alias("mae"),
            sqrt(mse).alias("rmse"),
            when(is_constant, (F.max(abs_error) == 0).cast("double"))
            .otherwise(r2)
            .alias("r2"),
            *[
                avg((abs_error <= days).cast("double")).alias(f"within_{days}d")
                for days in (1, 2)
            ],
        )
    )


def regression_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``regression_scores`` plus the exact median absolute error. ``by`` must not be empty."""
    checkpointed = checkpoint(predictions.select(*by, "actual_days", "predicted_days"))
    errors = residuals(checkpointed).withColumn("error", F.abs("residual"))
    medians = exact_quantiles(errors, by, "error", MEDIAN).select(
        *by, col("median").alias("median_ae")
    )
    metrics = join_null_safe(regression_scores(checkpointed, by), medians, by)
    return metrics.select(
        *by, "n", "mae", "rmse", "r2", "median_ae", "within_1d", "within_2d"
    )


def error_by_band(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Break down prediction error by actual LOS band. Empty bands are omitted."""
    return (
        residuals(predictions)
        .groupBy(*by, los_band("actual_days").alias("band"))
        .agg(
            count("*").alias("n"),
            avg(F.abs("residual")).alias("mae"),
            avg("predicted_days").alias("mean_pred"),
            avg("actual_days").alias("mean_true"),
        )
    )


def _confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with confusion counts and marginals. Unknown predicted labels are ignored."""
    counts = [
        count_if(
            (col("actual_class") == CLASS_NAMES[i])
            & (col("predicted_class") == CLASS_NAMES[j])
        ).alias(f"n_{i}_{j}")
        for i, j in product(_CLASS_CODES, _CLASS_CODES)
    ]
    marginals = {
        **{
            f"actual_{i}": sum(_confusion_cell(i, j) for j in _CLASS_CODES)
            for i in _CLASS_CODES
        },
        **{
            f"predicted_{j}": sum(_confusion_cell(i, j) for i in _CLASS_CODES)
            for j in _CLASS_CODES
        },
    }
    valid_df = predictions.filter(col("predicted_class").isin(*CLASS_NAMES))
    return (
        valid_df.groupBy(*by).agg(count("*").alias("n"), *counts).withColumns(marginals)
    )


def _confusion_cell(actual: int, predicted: int) -> Column:
    return col(f"n_{actual}_{predicted}")


def _class_scores(code: int) -> dict[str, Column]:
    tp = _confusion_cell(code, code)
    actual = col(f"actual_{code}")
    predicted = col(f"predicted_{code}")
    scores = (
        ratio_or_zero(tp, predicted),
        ratio_or_zero(tp, actual),
        ratio_or_zero(2 * tp, actual + predicted),
    )
    return dict(zip(_CLASS_SCORES, scores))


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix in long format, including zero counts."""
    cells = [
        struct(
            lit(CLASS_NAMES[i]).alias("actual_class"),
            lit(CLASS_NAMES[j]).alias("predicted_class"),
            _confusion_cell(i, j).alias("n"),
        )
        for i, j in product(_CLASS_CODES, _CLASS_CODES)
    ]
    return _confusion_counts(predictions, by).select(*by, inline(array(*cells)))


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, macro precision, recall and F1 over all classes, and quadratic weighted kappa.

    The classes are ordinal, so kappa weights each misclassification by the squared class distance.
    """
    per_class = [_class_scores(code) for code in _CLASS_CODES]
    penalties = [
        (i, j, (i - j) ** 2) for i, j in product(_CLASS_CODES, _CLASS_CODES) if i != j
    ]
    observed = sum(_confusion_cell(i, j) * weight for i, j, weight in penalties)
    expected = sum(
        col(f"actual_{i}").cast("double") * col(f"predicted_{j}") * weight
        for i, j, weight in penalties
    )
    return _confusion_counts(predictions, by).select(
        *by,
        "n",
        try_divide(
            sum(_confusion_cell(code, code) for code in _CLASS_CODES), "n"
        ).alias("accuracy"),
        *[
            (sum(scores[name] for scores in per_class) / len(_CLASS_CODES)).alias(
                f"{name}_macro"
            )
            for name in _CLASS_SCORES
        ],
        (1 - try_divide(observed.cast("double") * col("n"), expected)).alias("kappa"),
    )


def class_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and support-weighted averages."""
    per_class = [_class_scores(code) for code in _CLASS_CODES]
    supports = [col(f"actual_{code}") for code in _CLASS_CODES]

    def build_row(label: str, scores: dict[str, Column], support: Column) -> Column:
        score_cols = [score.alias(name) for name, score in scores.items()]
        return struct(lit(label).alias("label"), *score_cols, support.alias("support"))

    def average_scores(weights: Sequence[Column]) -> dict[str, Column]:
        return {
            name: ratio_or_zero(
                sum(
                    scores[name] * weight for scores, weight in zip(per_class, weights)
                ),
                sum(weights),
            )
            for name in _CLASS_SCORES
        }

    report_rows = [
        *map(build_row, CLASS_NAMES, per_class, supports),
        build_row("macro", average_scores([lit(1)] * len(_CLASS_CODES)), col("n")),
        build_row("weighted", average_scores(supports), col("n")),
    ]
    return _confusion_counts(predictions, by).select(*by, inline(array(*report_rows)))
