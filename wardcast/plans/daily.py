"""Predict the remaining length of stay after each full ICU day from that day's measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, expr, lit

from wardcast.models.linear import Ridge
from wardcast.models.training import FitRequest, Task, TrainingData, predict, train
from wardcast.operators.aggregates import concept_statistics
from wardcast.operators.events import STAY_DAY_KEYS, daily_events
from wardcast.operators.features import FeatureMatrix, daily_records, value_counts
from wardcast.operators.joins import union_labelled
from wardcast.operators.splits import is_train
from wardcast.plans.study import Study
from wardcast.runtime import checkpoint_as_parquet
from wardcast.sources.reports import Reports

DAY_COLUMNS = (
    *STAY_DAY_KEYS,
    "subject_id",
    "split",
    "n_vital_values",
    "n_lab_values",
    "remaining_days",
)


def daily_matrix(study: Study) -> FeatureMatrix:
    """Build a feature matrix with one row per full day of each stay in the study's matrix.

    Each row has ``DAY_COLUMNS`` and the study's features computed from that day only. Each event table is
    joined to the stays once rather than once per day.
    """
    catalog = study.extracts.catalog
    layout = study.matrix.layout
    aggregates = {}
    for source in study.extracts.sources:
        events = daily_events(
            catalog[source.events_table],
            study.extracts.stays(),
            source,
            catalog.concepts(source),
        )
        aggregates[source.name] = concept_statistics(
            events, keys=(*STAY_DAY_KEYS, "concept")
        )
    stay_days = (
        study.divide(study.matrix.rows.drop("features"))
        .filter("los_icu_days >= 1")
        .selectExpr(
            "icustay_id",
            "split",
            "los_icu_days",
            "explode(sequence(1, int(los_icu_days))) AS day",
        )
        .withColumn("remaining_days", col("los_icu_days") - col("day"))
    )
    demographics_df = study.extracts.demographics()
    records = daily_records(
        stay_days,
        union_labelled("source", aggregates),
        demographics_df,
        study.config.features,
    )
    features_df = records.select("*", *value_counts()).select(
        *DAY_COLUMNS, layout.values().alias("features")
    )
    return FeatureMatrix(checkpoint_as_parquet(features_df, "days"), layout)


def run_remaining_length(study: Study, reports: Reports) -> DataFrame:
    """Fit a ridge model on the training split and write the daily matrix, predictions and test errors.

    The day number is included as a feature. Errors are reported per day, with the overall rollup under a null
    ``day``. Returns the predictions, which are null if the training set is empty.
    """
    matrix = daily_matrix(study)
    stay_days = matrix.rows.withColumn(
        "features", array_append("features", col("day").cast("float"))
    )
    train_data = TrainingData(
        stay_days.filter(is_train()).withColumnRenamed("remaining_days", "los_icu_days")
    )
    (fitted,) = train(
        train_data, [FitRequest(Ridge(), tuple(range(len(matrix.layout) + 1)))]
    )
    baseline = (
        lit(train_data.targets(None).mean_days).cast("double").alias("baseline_days")
    )
    predictions = predict(stay_days, [fitted.model], Task.REGRESSION).select(
        *DAY_COLUMNS, "predicted_days", baseline
    )
    predictions = reports.write("daily_predictions", predictions)
    error_metrics = [
        expr("count(*) AS n"),
        expr("avg(abs(remaining_days - predicted_days)) AS model_mae"),
        expr("avg(abs(remaining_days - baseline_days)) AS baseline_mae"),
    ]
    reports.write_all(
        daily_matrix=matrix.wide(DAY_COLUMNS),
        daily_matrix_features=matrix.layout.to_table(study.spark),
        daily_errors=predictions.filter(~is_train()).rollup("day").agg(*error_metrics),
    )
    return predictions
