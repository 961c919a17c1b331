"""Tune a gradient-boosted length-of-stay model and evaluate it on held-out patients."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardcast.models.baselines import MeanBaseline
from wardcast.models.selection import (
    NO_LABS,
    WITH_LABS,
    ModelCandidate,
    cross_validate,
    importance_table,
    search_results,
)
from wardcast.models.training import Model, Task, lookup_by_model, predict
from wardcast.operators.metrics import error_by_band, regression_metrics, with_actuals
from wardcast.operators.splits import is_train
from wardcast.plans.study import Study
from wardcast.runtime import checkpoint
from wardcast.sources.reports import Reports

BASELINE = "baseline"


class TuningResult(NamedTuple):
    """The cross-validation error of each hyperparameter set, and the best model refitted on each matrix."""

    results: DataFrame
    models: Mapping[str, Model]


def tune(study: Study, matrix_names: Sequence[str] = (WITH_LABS,)) -> TuningResult:
    """Cross-validate each hyperparameter set on the matrix with labs, then refit the best on the full training set."""
    learners = list(study.lineup.search.values())
    candidates = [
        ModelCandidate(str(i + 1), WITH_LABS, learner, study.positions())
        for i, learner in enumerate(learners)
    ]
    fold_scores = cross_validate(study.training, candidates, Task.REGRESSION)
    results = checkpoint(search_results(fold_scores, list(study.lineup.search)))
    best_learner = learners[results.filter("is_best").first().draw - 1]
    return TuningResult(
        results, dict(zip(matrix_names, study.refit(best_learner, matrix_names)))
    )


def tuned_importances(study: Study, tuning: TuningResult) -> DataFrame:
    """Rank the features by their importance in the tuned model with labs."""
    return importance_table(
        study.spark, study.matrix.layout, tuning.models[WITH_LABS].importances()
    )


def run_regression(study: Study, reports: Reports) -> DataFrame:
    """Tune, score every stay with and without labs, write the test set reports and return the predictions."""
    study.require_fair_control()
    tuning = tune(study, (WITH_LABS, NO_LABS))
    models = {**tuning.models, BASELINE: study.refit(MeanBaseline())[0]}
    predictions = predict(study.examples, list(models.values()), Task.REGRESSION)
    predictions = checkpoint(
        predictions.withColumn(
            "model", lookup_by_model(dict(enumerate(models)), "string")
        )
    )
    test_predictions = with_actuals(predictions.filter(~is_train()))
    pivot_columns = [
        F.max(when(col("model") == name, col("predicted_days"))).alias(
            f"predicted_{name}"
        )
        for name in tuning.models
    ]
    outputs = reports.write_all(
        regression_predictions=predictions.groupBy(
            "icustay_id", "subject_id", "los_icu_days", "split"
        )
        .agg(*pivot_columns)
        .withColumn("residual", col("los_icu_days") - col(f"predicted_{WITH_LABS}")),
        tuned_settings=tuning.results,
        regression_metrics=regression_metrics(test_predictions, ["model"]),
        error_by_band=error_by_band(test_predictions, ["model"]),
        feature_importance=tuned_importances(study, tuning),
    )
    return outputs["regression_predictions"]
