"""Select a length-of-stay classifier and evaluate it on held-out patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardcast.functions.lengths import PROBABILITY_COLUMNS
from wardcast.models.selection import WITH_LABS
from wardcast.models.training import Task, predict
from wardcast.operators.auroc import exact_auroc
from wardcast.operators.metrics import (
    class_report,
    classification_metrics,
    confusion_matrix,
)
from wardcast.operators.splits import is_train
from wardcast.plans.comparison import run_leaderboard
from wardcast.plans.study import Study
from wardcast.sources.reports import Reports


def run_classification(
    study: Study, reports: Reports, leaderboard: DataFrame | None = None
) -> DataFrame:
    """Refit the best cross-validated classifier, score every stay and write the test set reports.

    Pass an existing ``leaderboard`` to skip cross-validation. Returns the predictions.
    """
    if leaderboard is None:
        leaderboard = run_leaderboard(study, Task.CLASSIFICATION, reports)
    best_model = (
        leaderboard.filter((col("matrix") == WITH_LABS) & (col("rank") == 1))
        .first()
        .model
    )
    scored_df = predict(
        study.examples,
        study.refit(study.lineup.learners[best_model]),
        Task.CLASSIFICATION,
    )
    columns = [
        "icustay_id",
        "subject_id",
        "los_class",
        "split",
        lit(best_model).alias("model"),
        "predicted_class",
    ]
    predictions = reports.write(
        "classification_predictions", scored_df.select(*columns, *PROBABILITY_COLUMNS)
    )

    test_df = predictions.filter(~is_train()).withColumnRenamed(
        "los_class", "actual_class"
    )
    auroc_df = reports.write("classification_auroc", exact_auroc(test_df, ["model"]))
    macro_auroc = auroc_df.groupBy("model").agg(F.max("auroc_macro").alias("auroc"))
    reports.write_all(
        classification_metrics=classification_metrics(test_df, ["model"]).join(
            macro_auroc, "model", "left"
        ),
        class_report=class_report(test_df, ["model"]),
        confusion_matrix=confusion_matrix(test_df, ["model"]),
    )
    return predictions
