"""Queries that fit a model on the training set and predict length of stay (LOS) for the full feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.lengths import PROBABILITY_COLUMNS, los_class
from wardcast.models.baselines import MeanBaseline
from wardcast.models.linear import Ridge
from wardcast.operators.cohort import open_stays
from wardcast.plans.scoring import Scorer
from wardcast.plans.study import Study
from wardcast.runtime import scratch_folder


def _predict_days(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    study = Study(spark, data_dir)
    predictions = study.hold_out(study.lineup.learners[model_name])
    return predictions.select(
        "icustay_id", "subject_id", "los_icu_days", "split", "predicted_days"
    )


def _predict_classes(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    study = Study(spark, data_dir)
    predictions = study.hold_out(study.lineup.learners[model_name]).withColumn(
        "los_class", los_class("los_icu_days")
    )
    return predictions.select(
        "icustay_id",
        "subject_id",
        "los_class",
        "split",
        "predicted_class",
        *PROBABILITY_COLUMNS,
    )


def baseline_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training set's mean LOS for every stay, as the regression baseline."""
    return _predict_days(spark, data_dir, "baseline_mean")


def ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict LOS with ridge regression on standardised features, using an L2 penalty of 1."""
    return _predict_days(spark, data_dir, "ridge")


def forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict LOS with a random forest of 300 deep trees and at least 4 stays per leaf."""
    return _predict_days(spark, data_dir, "forest_regressor")


def gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict LOS with 300 gradient-boosted trees of depth 5."""
    return _predict_days(spark, data_dir, "gbt_regressor")


def gbt_deep_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict LOS with 400 gradient-boosted trees of depth 6 and 80% row and feature subsampling."""
    return _predict_days(spark, data_dir, "gbt_deep_regressor")


def gbt_light_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict LOS with 400 gradient-boosted trees of depth 5 and 80% row and feature subsampling."""
    return _predict_days(spark, data_dir, "gbt_light_regressor")


def baseline_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training set's majority class for every stay, as the classification baseline."""
    return _predict_classes(spark, data_dir, "baseline_majority")


def logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict LOS class with class-balanced multinomial logistic regression."""
    return _predict_classes(spark, data_dir, "logistic")


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict LOS class with a class-balanced random forest of 300 deep trees."""
    return _predict_classes(spark, data_dir, "forest_classifier")


def gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict LOS class with 300 class-balanced gradient-boosted trees of depth 5."""
    return _predict_classes(spark, data_dir, "gbt_classifier")


def gbt_light_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict LOS class with 400 class-balanced gradient-boosted trees of depth 5."""
    return _predict_classes(spark, data_dir, "gbt_light_classifier")


def gbt_deep_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict LOS class with 400 unweighted gradient-boosted trees of depth 6 and 80% row and feature subsampling."""
    return _predict_classes(spark, data_dir, "gbt_deep_classifier")


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold ridge and mean-baseline predictions for training stays, with folds grouped by patient."""
    predictions = Study(spark, data_dir).out_of_fold_days(
        {"predicted_days": Ridge(), "baseline_days": MeanBaseline()}
    )
    return predictions.drop("los_class")


def fit_and_store_scorer(study: Study) -> Scorer:
    """Fit a ridge model on all stays in the study, save it, and return the reloaded scorer."""
    path = scratch_folder(study.spark, "scorer")
    Scorer.fit(study).save(study.spark, path)
    return Scorer.load(study.spark, path)


def score_open_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict LOS for each open stay from its first 24 hours."""
    study = Study(spark, data_dir)
    catalog = study.extracts.catalog
    scored = fit_and_store_scorer(study).score_stays(
        catalog, open_stays(catalog["icustays"])
    )
    return scored.select("icustay_id", "subject_id", "predicted_days")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions, in days relative to the mean, for stays in the matrix and open stays."""
    study = Study(spark, data_dir)
    scorer = fit_and_store_scorer(study)
    catalog = study.extracts.catalog
    completed_df = study.matrix.rows.selectExpr(
        "icustay_id", "false AS is_open", "features"
    )
    open_df = scorer.features_of(catalog, open_stays(catalog["icustays"])).selectExpr(
        "icustay_id", "true", "features"
    )
    columns = (
        "icustay_id",
        "feature",
        "is_open",
        "value",
        "contribution",
        "rank",
        "base_days",
        "predicted_days",
    )
    return scorer.explain(completed_df.union(open_df)).select(*columns)
