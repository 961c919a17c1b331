"""Temporal validation: train on stays before the charting system migration and evaluate on stays after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from wardcast.models.training import (
    FitRequest,
    Task,
    TrainingData,
    lookup_by_model,
    predict,
    train,
)
from wardcast.operators.drift import drift_by_feature
from wardcast.operators.features import FeatureMatrix
from wardcast.operators.joins import join_skew_aware
from wardcast.operators.metrics import regression_metrics, with_actuals
from wardcast.operators.splits import TEST, TRAIN, is_train, assert_no_leakage
from wardcast.plans.study import Study
from wardcast.runtime import checkpoint, checkpoint_as_parquet
from wardcast.sources.reports import Reports

NEW_SYSTEM, UNUSED = "current", "unused"
# Maps each evaluated learner to its prediction column.
PREDICTION_COLUMNS = {
    "baseline_mean": "baseline_days",
    "ridge": "ridge_days",
    "gbt_regressor": "boosted_days",
}


def split_at_system_change(
    stays: DataFrame, icustays: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Add ``cutoff``, the earliest ``intime`` recorded by the new system, and each stay's ``split``.

    Stays admitted and ended before the cutoff go to the training set. Stays admitted at or after it go to the test
    set, unless the patient has a training stay. All others, including those missing a required timestamp, are unused.
    """
    # Collect as a string to preserve the wall-clock time in any time zone.
    (cutoff,) = (
        icustays.filter(col("dbsource") == NEW_SYSTEM)
        .agg(F.min("intime").cast("string"))
        .first()
    )
    stay_times = stays.select("icustay_id", "subject_id")
    stay_times = stay_times.join(
        icustays.select("icustay_id", "hadm_id", "outtime"), "icustay_id"
    )
    admit_times = admissions.select("hadm_id", "admittime")
    stay_times = join_skew_aware(
        stay_times,
        admit_times,
        ["hadm_id"],
        "left",
        spread_by="icustay_id",
        counted=icustays,
    )
    stay_times = checkpoint_as_parquet(
        stay_times.withColumn("cutoff", lit(cutoff).cast("timestamp_ntz")), "stay-times"
    )

    is_before_cutoff = expr("admittime < cutoff AND outtime < cutoff")
    train_patients = (
        stay_times.filter(is_before_cutoff)
        .selectExpr("subject_id", "true AS known")
        .distinct()
    )
    split = (
        when(is_before_cutoff, TRAIN)
        .when(expr("admittime >= cutoff AND known IS NULL"), TEST)
        .otherwise(UNUSED)
    )
    flagged_stays = join_skew_aware(
        stay_times, train_patients, ["subject_id"], "left", spread_by="icustay_id"
    )
    result = checkpoint(
        stays.join(
            flagged_stays.select("icustay_id", "cutoff", split.alias("split")),
            "icustay_id",
        )
    )
    assert_no_leakage(result.filter(col("split") != UNUSED), "split")
    return result


def build_temporal_split(study: Study) -> DataFrame:
    """Split the study's matrix rows at the charting system migration."""
    catalog = study.extracts.catalog
    return split_at_system_change(
        study.matrix.rows, catalog["icustays"], catalog["admissions"]
    )


def run_feature_drift(study: Study, reports: Reports) -> DataFrame:
    """Write and return each feature's drift across the migration. No model is fitted."""
    drift = drift_by_feature(
        FeatureMatrix(build_temporal_split(study), study.matrix.layout)
    )
    return reports.write_all(feature_drift=drift)["feature_drift"]


def run_temporal_validation(study: Study, reports: Reports) -> DataFrame:
    """Fit on pre-migration stays, score every stay, and write metrics for the post-migration test set.

    Returns the predictions, which are null if the training set is empty.
    """
    stays = build_temporal_split(study)
    fit_requests = [
        FitRequest(study.lineup.learners[name], study.positions())
        for name in PREDICTION_COLUMNS
    ]
    models = [
        model
        for model, _ in train(TrainingData(stays.filter(is_train())), fit_requests)
    ]
    predictions = predict(stays, models, Task.REGRESSION)
    predictions = checkpoint(
        predictions.withColumn(
            "model", lookup_by_model(dict(enumerate(PREDICTION_COLUMNS)), "string")
        )
    )
    pivot_columns = [
        F.max(when(col("model") == name, col("predicted_days"))).alias(column)
        for name, column in PREDICTION_COLUMNS.items()
    ]
    by_stay = predictions.groupBy(
        "icustay_id", "subject_id", "los_icu_days", "cutoff", "split"
    )
    outputs = reports.write_all(
        temporal_predictions=by_stay.agg(*pivot_columns),
        temporal_metrics=regression_metrics(
            with_actuals(predictions.filter(col("split") == TEST)), ["model"]
        ),
    )
    return outputs["temporal_predictions"]
