"""One-vs-rest area under the ROC curve (AUROC) for each length-of-stay class.

AUROC is the fraction of positive-negative pairs that the scores rank correctly. It is computed from
a cumulative count of negatives over the distinct scores, so the pairs are never materialised.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardcast.functions.lengths import CLASS_NAMES, PROBABILITY_COLUMNS
from wardcast.operators.joins import join_null_safe
from wardcast.operators.ranking import running_totals
from wardcast.runtime import broadcast_if_small, checkpoint

SCORE_BINS = 4_096
TOLERANCE = 0.004


def exact_auroc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute positive and negative counts and exact ``auroc`` per group and class, plus ``auroc_macro`` per group."""
    return _with_macro_auroc(
        _exact_auroc(_explode_class_scores(predictions, by), [*by, "los_class"]), by
    )


def approximate_auroc(
    predictions: DataFrame, by: Sequence[str] = (), tolerance: float = TOLERANCE
) -> DataFrame:
    """Approximate ``exact_auroc`` to within ``tolerance`` using a fixed-size histogram of the scores.

    Only pairs in the same bin can be misranked, which bounds the error. In the rare case that a group's scores
    fall into so few bins that the bound exceeds the tolerance, that group falls back to the exact computation.
    """
    keys = [*by, "los_class"]
    scores = _explode_class_scores(predictions, by)
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bins = (
        scores.groupBy(*keys, floor(col("score") * SCORE_BINS).alias("bin"))
        .agg(*_outcome_counts(), (F.min("score") < F.max("score")).alias("mixed"))
        .withColumn("negatives_so_far", F.sum("negatives").over(cumulative_window))
    )
    error_bound = _pair_fraction(
        when(col("mixed"), col("negatives") / 2).otherwise(0.0)
    )
    estimates = checkpoint(
        bins.groupBy(*keys).agg(
            *_auroc_exprs(), (zeroifnull(error_bound) > tolerance).alias("doubtful")
        )
    )
    auroc_df = estimates.filter(~col("doubtful")).drop("doubtful")
    fallback_groups = estimates.filter("doubtful")
    if not fallback_groups.isEmpty():
        fallback_scores = join_null_safe(
            scores, broadcast_if_small(fallback_groups.select(*keys)), keys
        )
        auroc_df = auroc_df.unionByName(_exact_auroc(fallback_scores, keys))
    return _with_macro_auroc(auroc_df, by)


def _explode_class_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode predictions into one row per class, keeping only those whose probabilities are all in [0, 1]."""
    is_valid = reduce(
        and_, [col(column).between(0, 1) for column in PROBABILITY_COLUMNS]
    )
    class_scores = [
        struct(lit(name).alias("los_class"), col(column).alias("score"))
        for name, column in zip(CLASS_NAMES, PROBABILITY_COLUMNS)
    ]
    return predictions.filter(is_valid).select(
        *by, "actual_class", inline(array(*class_scores))
    )


def _outcome_counts() -> list[Column]:
    is_positive = col("actual_class") == col("los_class")
    return [
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    ]


def _exact_auroc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts_by_score = scores.groupBy(*keys, "score").agg(*_outcome_counts())
    cumulative_counts = running_totals(
        counts_by_score, keys, ["score"], {"negatives_so_far": col("negatives")}
    )
    return cumulative_counts.groupBy(*keys).agg(*_auroc_exprs())


def _pair_fraction(negatives_per_positive: Column) -> Column:
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("positives") * negatives_per_positive), n_pairs)


def _auroc_exprs() -> list[Column]:
    negatives_below = col("negatives_so_far") - col("negatives") / 2
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        _pair_fraction(negatives_below).alias("auroc"),
    ]


def _with_macro_auroc(auroc_df: DataFrame, by: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*by)
    all_classes_defined = count("auroc").over(group_window) == len(CLASS_NAMES)
    return auroc_df.withColumn(
        "auroc_macro", when(all_classes_defined, avg("auroc").over(group_window))
    )
