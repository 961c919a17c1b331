"""Shared state for a study: the feature matrix, train/test split and folds, each computed lazily and cached."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardcast.config import StudyConfig
from wardcast.models.presets import Lineup, standard_lineup
from wardcast.models.selection import (
    WITH_LABS,
    ModelCandidate,
    cross_validate,
    predict_out_of_fold,
)
from wardcast.models.training import (
    FitRequest,
    Learner,
    Model,
    Task,
    TrainingData,
    predict,
    train,
)
from wardcast.operators.features import FeatureMatrix, build_matrix, assert_same_stays
from wardcast.operators.splits import is_train, split_stays
from wardcast.plans.extracts import Extracts
from wardcast.runtime import checkpoint
from wardcast.sources.cache import ResultCache
from wardcast.sources.catalog import Catalog


class Study:
    """Feature preparation and model training for one cohort.

    The matrices with and without labs are projections of a single table that also holds the split,
    the folds and both targets, so they always share the same split and fold assignments.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: StudyConfig = StudyConfig(),
        lineup: Lineup | None = None,
        cache_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.config = config
        self.lineup = lineup or standard_lineup(config.seed)
        self.extracts = Extracts(
            Catalog(spark, data_dir),
            config,
            ResultCache(spark, cache_dir) if cache_dir else None,
        )

    @cached_property
    def matrix(self) -> FeatureMatrix:
        """The feature matrix."""
        self.extracts.load()
        return build_matrix(self.extracts.candidates(), self.config.features)

    @cached_property
    def examples(self) -> DataFrame:
        """The matrix rows with their ``split`` and ``fold``."""
        return self.divide(self.matrix.rows, folds=True)

    @cached_property
    def training(self) -> TrainingData:
        """The training split of ``examples``."""
        return TrainingData(
            self.examples.filter(is_train()),
            self.config.split.folds,
            self.config.class_edges,
        )

    def stays(self) -> DataFrame:
        """Checkpoint and return the matrix's stays and their lengths, for jobs that need no features."""
        return checkpoint(
            self.extracts.matrix_stays().select(
                "icustay_id", "subject_id", "los_icu_days"
            )
        )

    def divide(self, stays: DataFrame, folds: bool = False) -> DataFrame:
        """Add ``split`` and optionally ``fold`` to the matrix's stays. Raises if a patient is in both splits."""
        return split_stays(stays, self.config.split, self.config.seed, folds)

    def positions(self, matrix_name: str = WITH_LABS) -> tuple[int, ...]:
        """Return the feature indices of the matrix with or without labs."""
        return self.matrix.layout.positions(labs=matrix_name == WITH_LABS)

    def require_fair_control(self) -> None:
        """Raise if including labs added or dropped a stay, which would invalidate the no-labs matrix as a control."""
        assert_same_stays(self.examples, self.extracts.matrix_stays())

    def hold_out(self, learner: Learner) -> DataFrame:
        """Fit one learner on the training set and return predictions for every stay."""
        if learner.uses_features:
            stays = self.divide(checkpoint(self.matrix.rows))
            positions = self.positions()
        else:
            stays, positions = self.divide(self.stays()), ()
        training_data = TrainingData(
            stays.filter(is_train()), edges=self.config.class_edges
        )
        (fit_result,) = train(training_data, [FitRequest(learner, positions)])
        return predict(stays, [fit_result.model], learner.task).drop("model_no")

    def refit(
        self, learner: Learner, matrix_names: Sequence[str] = (WITH_LABS,)
    ) -> list[Model]:
        """Refit a learner selected by cross-validation on the full training set, once per matrix."""
        return [
            model
            for model, _ in train(
                self.training,
                [FitRequest(learner, self.positions(name)) for name in matrix_names],
            )
        ]

    def candidates(
        self, task: Task, matrix_names: Sequence[str] = (WITH_LABS,)
    ) -> list[ModelCandidate]:
        """Build a candidate for each of the task's learners on each matrix."""
        learners = self.lineup.of(task).items()
        return [
            ModelCandidate(name, m, learner, self.positions(m))
            for m in matrix_names
            for name, learner in learners
        ]

    def compare(
        self, task: Task, matrix_names: Sequence[str] = (WITH_LABS,)
    ) -> DataFrame:
        """Cross-validate the task's candidates on the same folds and return the per-fold scores."""
        return cross_validate(self.training, self.candidates(task, matrix_names), task)

    def out_of_fold_days(self, regressors: dict[str, Learner]) -> DataFrame:
        """Return every stay with one column of out-of-fold predicted days per regressor, null for test stays."""
        candidates = [
            ModelCandidate(name, WITH_LABS, learner, self.positions())
            for name, learner in regressors.items()
        ]
        predictions = predict_out_of_fold(
            self.training, candidates, Task.REGRESSION
        ).predictions
        pivot_columns = [
            F.max(when(col("model") == name, col("predicted_days"))).alias(name)
            for name in regressors
        ]
        return self.examples.drop("features").join(
            predictions.groupBy("icustay_id").agg(*pivot_columns), "icustay_id", "left"
        )
