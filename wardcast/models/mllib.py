"""Adapter for using any MLlib regressor or probabilistic classifier in a study."""

from __future__ import annotations

import time
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, zeroifnull

from wardcast.functions.lengths import CLASS_NAMES
from wardcast.functions.numeric import ratio_or_zero
from wardcast.models.training import (
    ConstantModel,
    FitRequest,
    FitResult,
    Learner,
    Model,
    Task,
    TrainingData,
    solver_tasks,
)
from wardcast.models.vectors import feature_vector
from wardcast.operators.joins import union_all
from wardcast.operators.preprocess import balanced_weights
from wardcast.runtime import run_concurrently

_CLASS_CODES = range(len(CLASS_NAMES))


@dataclass(frozen=True)
class MLlibModel(Model):
    """An averaging ensemble of fitted MLlib models, with the expression that builds their feature vector.

    With ``one_vs_rest``, ``parts`` holds binary classifiers ordered by estimator, then by class.
    """

    task: Task
    positions: tuple[int, ...]
    vector: Column
    parts: tuple[Transformer, ...]
    one_vs_rest: bool

    @classmethod
    def apply_all(cls, df: DataFrame, models: Mapping[int, MLlibModel]) -> DataFrame:
        return union_all(
            model._apply(df.filter(col("model_no") == model_no))
            for model_no, model in models.items()
        )

    def importances(self) -> dict[int, float]:
        importances = [
            model.featureImportances.toArray()
            for model in self.parts
            if hasattr(model, "featureImportances")
        ]
        return (
            dict(zip(self.positions, sum(importances).tolist())) if importances else {}
        )

    def _apply(self, df: DataFrame) -> DataFrame:
        scored = df.withColumn("features", self.vector)
        output_cols = [f"part_{i}" for i in range(len(self.parts))]
        for name, model in zip(output_cols, self.parts):
            output = (
                col("prediction")
                if self.task is Task.REGRESSION
                else vector_to_array(col("probability"))
            )
            scored = model.transform(scored).select(*scored.columns, output.alias(name))
        if self.task is Task.REGRESSION:
            return scored.select(
                *df.columns,
                array(sum(map(col, output_cols)) / len(output_cols)).alias("output"),
            )
        if self.one_vs_rest:
            scores = [
                sum(
                    zeroifnull(get(name, 1))
                    for name in output_cols[code :: len(_CLASS_CODES)]
                )
                for code in _CLASS_CODES
            ]
        else:
            scores = [
                sum(zeroifnull(get(name, code)) for name in output_cols)
                for code in _CLASS_CODES
            ]
        return scored.select(
            *df.columns,
            array(*[ratio_or_zero(score, sum(scores)) for score in scores]).alias(
                "output"
            ),
        )


class _FitJob(NamedTuple):
    """A single MLlib estimator fit belonging to a ``FitRequest``."""

    fit: FitRequest
    estimator: Estimator
    label: Column


@dataclass(frozen=True, kw_only=True)
class MLlibLearner(Learner):
    """Base class for MLlib learners fitted on median-imputed, optionally standardised, non-constant features.

    ``one_vs_rest`` fits a binary classifier per class and normalises their probabilities to sum to 1.
    """

    task: Task
    standardise: bool = False
    balanced: bool = False
    one_vs_rest: bool = False

    @abstractmethod
    def estimators(self) -> list[Estimator]:
        """Return one or more estimators, with default column names, whose predictions are averaged."""

    def tasks(self, n_rows: int) -> int:
        """Return the number of partitions for one estimator's training data."""
        return solver_tasks(n_rows)

    def padding(self) -> int:
        """Return the number of all-zero features to append to each feature vector."""
        return 0

    def examples(self, data: TrainingData, request: FitRequest) -> DataFrame:
        """Return the training examples with columns ``los_icu_days``, ``features`` and ``weight``."""
        positions = data.scaling(request.held_out).varying(request.positions)
        targets = data.targets(request.held_out)
        vectors = data.vectors(
            positions,
            request.held_out,
            self.standardise,
            self.tasks(targets.n),
            self.padding(),
        )
        class_weights = balanced_weights(targets.class_counts)
        weight = lit(class_weights)[data.class_code] if self.balanced else lit(1.0)
        return vectors.select("los_icu_days", "features", weight.alias("weight"))

    @classmethod
    def fit_all(
        cls, data: TrainingData, requests: Sequence[FitRequest]
    ) -> list[FitResult]:
        """Run one concurrent job per estimator and label. A model's fit time is the sum over its jobs."""

        def run_job(job: _FitJob) -> tuple[Transformer, float]:
            train_df = job.fit.learner.examples(data, job.fit).withColumn(
                "label", job.label.cast("double")
            )
            with data.solver_slots():
                start_time = time.perf_counter()
                return job.estimator.fit(train_df), time.perf_counter() - start_time

        job_groups = [request.learner._jobs(data, request) for request in requests]
        results = iter(
            run_concurrently(
                data.rows.sparkSession,
                run_job,
                [job for jobs in job_groups for job in jobs],
            )
        )
        return [
            request.learner._assemble(data, request, list(islice(results, len(jobs))))
            for request, jobs in zip(requests, job_groups)
        ]

    def _jobs(self, data: TrainingData, request: FitRequest) -> list[_FitJob]:
        if not data.scaling(request.held_out).varying(request.positions):
            return []
        if self.task is Task.REGRESSION:
            labels = [col("los_icu_days")]
        else:
            labels = (
                [data.class_code == code for code in _CLASS_CODES]
                if self.one_vs_rest
                else [data.class_code]
            )
        estimators = [
            estimator.setWeightCol("weight") if self.balanced else estimator
            for estimator in self.estimators()
        ]
        return [
            _FitJob(request, estimator.copy(), label)
            for estimator in estimators
            for label in labels
        ]

    def _assemble(
        self,
        data: TrainingData,
        request: FitRequest,
        results: Sequence[tuple[Transformer, float]],
    ) -> FitResult:
        scaling = data.scaling(request.held_out)
        targets = data.targets(request.held_out)
        if not results:
            counts = [
                bool(count) if self.balanced else count
                for count in targets.class_counts
            ]
            priors = tuple(count / sum(counts) for count in counts)
            return FitResult(
                ConstantModel(
                    (targets.mean_days,) if self.task is Task.REGRESSION else priors
                ),
                0.0,
            )
        models, fit_seconds = zip(*results)
        positions = scaling.varying(request.positions)
        vector = feature_vector(scaling, positions, self.standardise, self.padding())
        return FitResult(
            MLlibModel(self.task, positions, vector, models, self.one_vs_rest),
            sum(fit_seconds),
        )
