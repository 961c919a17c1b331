"""Cross-validation, model comparison and ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    dense_rank,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    stddev_pop,
    when,
    zeroifnull,
)

from wardcast.functions.lengths import PROBABILITY_COLUMNS, ClassEdges
from wardcast.functions.literals import array_literal, literal_table
from wardcast.models.presets import Hyperparameters
from wardcast.models.training import (
    FitRequest,
    Learner,
    Task,
    TrainingData,
    lookup_by_model,
    predict,
    train,
)
from wardcast.operators.auroc import exact_auroc
from wardcast.operators.layout import FLAG_SUFFIX, FeatureLayout
from wardcast.operators.metrics import (
    classification_metrics,
    regression_scores,
    with_actuals,
)
from wardcast.runtime import checkpoint
from wardcast.sources.concepts import LABS

WITH_LABS, NO_LABS = "with_labs", "no_labs"

FOLD_METRICS = {
    Task.REGRESSION: ("mae", "rmse", "r2"),
    Task.CLASSIFICATION: ("accuracy", "f1_macro", "kappa", "auroc"),
}
# Primary ranking metric for each task and its sign: 1 if higher is better, -1 if lower is better.
HEADLINE = {Task.REGRESSION: ("mae", -1), Task.CLASSIFICATION: ("kappa", 1)}
# Beyond this many decimal places, scores can differ purely because of floating-point summation order.
RELIABLE_DECIMALS = 12


class ModelCandidate(NamedTuple):
    """A named learner paired with a named feature set (``matrix``)."""

    model: str
    matrix: str
    learner: Learner
    positions: tuple[int, ...]


class TrialResults(NamedTuple):
    """Per-fit metadata and per-stay, per-candidate predictions, both with ``model_no``, ``model`` and ``matrix``."""

    fits: DataFrame
    predictions: DataFrame
    task: Task
    edges: ClassEdges

    def scores(self) -> DataFrame:
        """Return one checkpointed row per fit with the prediction count ``n``, task metrics and ``fit_seconds``."""
        scored = with_actuals(self.predictions, self.edges)
        if self.task is Task.REGRESSION:
            scores = regression_scores(scored, ["model_no"])
        else:
            scored = checkpoint(
                scored.select(
                    "model_no", "actual_class", "predicted_class", *PROBABILITY_COLUMNS
                )
            )
            auroc_df = (
                exact_auroc(scored, ["model_no"])
                .groupBy("model_no")
                .agg(F.max("auroc_macro").alias("auroc"))
            )
            scores = classification_metrics(scored, ["model_no"]).join(
                auroc_df, "model_no", "left"
            )
        columns = [
            "model",
            "matrix",
            "fold",
            zeroifnull("n").alias("n"),
            *FOLD_METRICS[self.task],
            "fit_seconds",
        ]
        return checkpoint(self.fits.join(scores, "model_no", "left").select(*columns))


def predict_out_of_fold(
    data: TrainingData, candidates: Sequence[ModelCandidate], task: Task
) -> TrialResults:
    """Generate out-of-fold predictions per candidate, fitting both model and preprocessing on the other folds."""
    trials = [
        (candidate, fold) for candidate in candidates for fold in range(data.folds)
    ]
    models_by_fold = [
        [model_no for model_no, (_, held_out) in enumerate(trials) if held_out == fold]
        for fold in range(data.folds)
    ]
    return _run_trials(
        data,
        trials,
        task,
        data.rows,
        array_literal(models_by_fold, "array<int>")[col("fold")],
    )


def _run_trials(
    data: TrainingData,
    trials: Sequence[tuple[ModelCandidate, int | None]],
    task: Task,
    stays: DataFrame,
    selected_models: Column | None = None,
) -> TrialResults:
    results = train(
        data,
        [
            FitRequest(candidate.learner, candidate.positions, fold)
            for candidate, fold in trials
        ],
    )
    fits = literal_table(
        stays.sparkSession,
        [
            (model_no, c.model, c.matrix, fold, results[model_no].seconds)
            for model_no, (c, fold) in enumerate(trials)
        ],
        "model_no int, model string, matrix string, fold int, fit_seconds double",
    )
    name_cols = {
        "model": lookup_by_model(
            {
                model_no: candidate.model
                for model_no, (candidate, _) in enumerate(trials)
            },
            "string",
        ),
        "matrix": lookup_by_model(
            {
                model_no: candidate.matrix
                for model_no, (candidate, _) in enumerate(trials)
            },
            "string",
        ),
    }
    predictions = predict(
        stays, [model for model, _ in results], task, selected_models
    ).withColumns(name_cols)
    return TrialResults(fits, predictions, task, data.edges)


def cross_validate(
    data: TrainingData, candidates: Sequence[ModelCandidate], task: Task
) -> DataFrame:
    """Return ``TrialResults.scores`` for every candidate on every fold."""
    return predict_out_of_fold(data, candidates, task).scores()


def holdout_scores(
    data: TrainingData,
    test_df: DataFrame,
    candidates: Sequence[ModelCandidate],
    task: Task,
) -> DataFrame:
    """Fit candidates on the full training set, score them on ``test_df`` and rank them within each feature set."""
    scores = _run_trials(
        data, [(candidate, None) for candidate in candidates], task, test_df
    ).scores()
    metric, sign = HEADLINE[task]
    return scores.drop("fold").withColumn("rank", _rank_in_matrix(sign * col(metric)))


def leaderboard(fold_scores: DataFrame, task: Task) -> DataFrame:
    """Add each model's mean and population standard deviation across folds, and its rank within its feature set."""
    model_window = Window.partitionBy("matrix", "model")
    summary_cols = {
        f"{metric}_{suffix}": agg_func(metric).over(model_window)
        for metric in FOLD_METRICS[task]
        for suffix, agg_func in (("mean", avg), ("std", stddev_pop))
    }
    metric, sign = HEADLINE[task]
    return (
        fold_scores.withColumns(summary_cols)
        .withColumn("fit_seconds_mean", avg("fit_seconds").over(model_window))
        .withColumn("rank", _rank_in_matrix(sign * col(f"{metric}_mean")))
    )


def _rank_in_matrix(score: Column) -> Column:
    return dense_rank().over(
        Window.partitionBy("matrix").orderBy(score.desc_nulls_last(), "model")
    )


def compare_lab_ablation(
    fold_scores: DataFrame, task: Task, layout: FeatureLayout
) -> DataFrame:
    """Compare each model's primary metric with and without labs. A positive ``improvement`` means labs help."""
    metric, sign = HEADLINE[task]
    metric_means = [
        avg(when(col("matrix") == matrix, col(metric))).alias(f"{metric}_{matrix}")
        for matrix in (NO_LABS, WITH_LABS)
    ]
    feature_counts = [
        lit(len(layout.positions(labs=False))).cast("long").alias("n_features_no_labs"),
        lit(len(layout)).cast("long").alias("n_features"),
    ]
    improvement = sign * (col(f"{metric}_{WITH_LABS}") - col(f"{metric}_{NO_LABS}"))
    return (
        fold_scores.groupBy("model")
        .agg(*feature_counts, *metric_means)
        .withColumn("improvement", F.round(improvement, RELIABLE_DECIMALS))
        .withColumn(
            "rank",
            row_number().over(Window.orderBy(desc_nulls_last("improvement"), "model")),
        )
    )


def search_results(
    fold_scores: DataFrame, param_sets: Sequence[Hyperparameters]
) -> DataFrame:
    """Return the cross-validated MAE per parameter set. Model names must be 1-based indices into ``param_sets``."""
    params_df = literal_table(
        fold_scores.sparkSession,
        [(draw, *params) for draw, params in enumerate(param_sets, start=1)],
        "draw int, rounds int, learning_rate double, leaves int, min_leaf_rows int, row_share double, "
        "feature_share double",
    )
    cv_scores = fold_scores.groupBy(col("model").cast("int").alias("draw")).agg(
        avg("mae").alias("cv_mae")
    )
    rank = row_number().over(Window.orderBy(asc_nulls_last("cv_mae"), "draw"))
    return params_df.join(cv_scores, "draw").withColumn("is_best", rank == 1)


def importance_table(
    spark: SparkSession,
    layout: FeatureLayout,
    gains: Mapping[int, float],
    top_n: int = 20,
) -> DataFrame:
    """Rank features by normalised split gain, adding the total importance of lab features and of measured flags."""
    total_gain = sum(gains.values()) or 1.0
    rows = [
        (
            name,
            name.startswith(LABS.feature_prefix),
            name.endswith(FLAG_SUFFIX),
            gains.get(position, 0.0) / total_gain,
        )
        for position, name in enumerate(layout.names)
    ]
    share_cols = {
        f"{kind}_share": F.sum(col("importance") * col(f"is_{kind}").cast("int")).over(
            Window.partitionBy()
        )
        for kind in ("lab", "flag")
    }
    return (
        literal_table(
            spark,
            rows,
            "feature string, is_lab boolean, is_flag boolean, importance double",
        )
        .withColumn(
            "rank", row_number().over(Window.orderBy(desc("importance"), "feature"))
        )
        .withColumn(f"in_top_{top_n}", col("rank") <= top_n)
        .withColumns(share_cols)
    )
