"""Feature drift between the train and test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, get, isnull

from wardcast.functions.literals import array_literal
from wardcast.functions.numeric import stable_mean, stable_std
from wardcast.operators.features import FeatureMatrix
from wardcast.operators.splits import TEST, TRAIN
from wardcast.runtime import broadcast_if_small, checkpoint


def drift_by_feature(matrix: FeatureMatrix) -> DataFrame:
    """Return one row of train/test drift metrics per feature. The matrix must have a ``split`` column.

    Each split reports its stay count, missing rate, and the mean and sample standard deviation of its non-null
    values. ``mean_shift`` is the change in mean, in train standard deviations, and ``missing_shift`` is the change
    in missing rate. ``unseen_share`` is the fraction of test values outside the train range, where a linear model
    has to extrapolate. If the feature is always null in train, every test value counts as out of range.

    Stays in neither split are ignored, and undefined metrics are null. Only per-feature aggregates are
    shuffled.
    """
    train = checkpoint(_summarise_split(_explode_features(matrix, TRAIN), TRAIN))
    values = _explode_features(matrix, TEST).join(
        broadcast_if_small(train, len(matrix.layout)), "position", "left"
    )
    out_of_range = f"(value BETWEEN min_{TRAIN} AND max_{TRAIN}) IS NOT TRUE"
    test = _summarise_split(
        values,
        TEST,
        f"avg(int({out_of_range})) FILTER (WHERE value IS NOT NULL) AS unseen_share",
    )
    return train.join(test, "position", "full").select(
        get(array_literal(matrix.layout.names, "string"), "position").alias("feature"),
        *[
            f"{metric}_{split}"
            for metric in ("n", "missing", "mean", "std")
            for split in (TRAIN, TEST)
        ],
        expr(f"try_divide(mean_{TEST} - mean_{TRAIN}, std_{TRAIN}) AS mean_shift"),
        expr(f"missing_{TEST} - missing_{TRAIN} AS missing_shift"),
        "unseen_share",
    )


def _explode_features(matrix: FeatureMatrix, split: str) -> DataFrame:
    stays = matrix.rows.filter(col("split") == split)
    return stays.selectExpr(
        "posexplode(cast(features AS array<double>)) AS (position, value)"
    )


def _summarise_split(values: DataFrame, split: str, *extra_aggs: str) -> DataFrame:
    metrics = {
        "n": count("*"),
        "missing": avg(isnull("value").cast("int")),
        "mean": stable_mean("value"),
        "std": stable_std("value"),
        "min": F.min("value"),
        "max": F.max("value"),
    }
    agg_exprs = [metric.alias(f"{name}_{split}") for name, metric in metrics.items()]
    return values.groupBy("position").agg(*agg_exprs, *map(expr, extra_aggs))
