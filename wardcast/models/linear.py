"""Ridge and multinomial logistic regression on standardised features, solved by MLlib.

MLlib averages the loss over rows whereas these models sum it, so the penalties are rescaled to give
the same optimum. Constant features are excluded: their coefficient is 0 anyway, and they would make
the normal equations singular.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, when, zip_with

from wardcast.functions.arrays import dot, evaluate_once, softmax
from wardcast.functions.lengths import CLASS_NAMES
from wardcast.functions.literals import array_literal
from wardcast.models.arrays import from_matrix, to_matrix
from wardcast.models.components import principal_axes
from wardcast.models.training import (
    ConstantModel,
    Model,
    IndependentLearner,
    Task,
    TrainingData,
    lookup_by_model,
    prepare_solver_input,
    solver_tasks,
)
from wardcast.models.vectors import feature_vector
from wardcast.operators.preprocess import Scaling, balanced_weights

# Approximate inverse curvature of the log loss. At this variance-to-penalty ratio, loss and penalty contribute equally.
VARIANCE_PER_PENALTY = 8

_UNSCALED_TYPE = """
    struct<positions: array<int>, medians: array<double>, weights: array<array<double>>, offsets: array<double>>"""


class LinearScore(NamedTuple):
    """An intercept and one coefficient per standardised feature."""

    intercept: float
    coefficients: tuple[float, ...]


@dataclass(frozen=True)
class LinearModel(Model):
    """Linear model on standardised features, with one score per output."""

    scaling: Scaling
    positions: tuple[int, ...]
    scores: tuple[LinearScore, ...]

    @classmethod
    def apply_all(cls, df: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
        params = lookup_by_model(
            {model_no: model._unscaled() for model_no, model in models.items()},
            _UNSCALED_TYPE,
        )
        imputed = expr(
            "zip_with(own.positions, own.medians, (at, median) -> coalesce(features[at], median))"
        )

        def compute_scores(values: Column) -> Column:
            return zip_with(
                "own.weights",
                "own.offsets",
                lambda weights, offset: dot(values, weights) + offset,
            )

        return (
            df.withColumn("own", params)
            .withColumn("output", evaluate_once(imputed, compute_scores))
            .drop("own")
        )

    def terms(self, positions: Sequence[int]) -> Column:
        """Return the contribution to the first score of each feature in ``positions``, or 0 if the model omits it."""
        coefficients = dict(zip(self.positions, self.scores[0].coefficients))
        weights = array_literal(
            (coefficients.get(position, 0.0) for position in positions), "double"
        )
        scaled = self.scaling.standardised(positions)
        return zip_with(
            scaled,
            weights,
            lambda value, weight: when(weight != 0, value * weight).otherwise(0.0),
        )

    def _unscaled(self) -> dict[str, Sequence]:
        """Return equivalent parameters for imputed, unscaled features, so scoring can skip standardisation."""
        scales = [self.scaling.scales[position] for position in self.positions]
        medians, means, divisors = np.reshape(
            [(scale.median, scale.mean, scale.unit) for scale in scales], (-1, 3)
        ).T
        intercepts, coefficients = map(np.array, zip(*self.scores))
        weights = coefficients / divisors
        arrays = {
            "medians": medians,
            "weights": weights,
            "offsets": intercepts - weights @ means,
        }
        return {
            "positions": self.positions,
            **{name: array.tolist() for name, array in arrays.items()},
        }


class LogisticModel(LinearModel):
    """Linear model that converts per-class scores to probabilities with softmax."""

    @classmethod
    def apply_all(cls, df: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
        return (
            super().apply_all(df, models).withColumn("output", softmax(col("output")))
        )


@dataclass(frozen=True)
class Ridge(IndependentLearner):
    """Minimises the sum of squared errors plus ``penalty`` times the sum of squared coefficients."""

    penalty: float = 1.0
    task = Task.REGRESSION

    def fit(
        self, data: TrainingData, positions: Sequence[int], held_out: int | None
    ) -> LinearModel:
        scaling = data.scaling(held_out)
        targets = data.targets(held_out)
        non_constant = scaling.varying(positions)
        if not non_constant or not targets.deviation_days:
            return LinearModel(scaling, (), (LinearScore(targets.mean_days, ()),))
        train_df = data.part(held_out).select(
            feature_vector(scaling, non_constant, standardise=True).alias("features"),
            col("los_icu_days").alias("label"),
        )
        reg_param = self.penalty * targets.deviation_days / targets.n
        model = LinearRegression(
            solver="normal", standardization=False, regParam=reg_param
        ).fit(train_df)
        return LinearModel(
            scaling,
            non_constant,
            (LinearScore(model.intercept, tuple(model.coefficients.toArray())),),
        )


@dataclass(frozen=True)
class Logistic(IndependentLearner):
    """Minimises the class-balanced sum of log losses plus half of ``penalty`` times the squared coefficients."""

    penalty: float = 1.0
    max_iterations: int = 2_000
    tolerance: float = 1e-10
    task = Task.CLASSIFICATION

    def fit(
        self, data: TrainingData, positions: Sequence[int], held_out: int | None
    ) -> Model:
        scaling = data.scaling(held_out)
        targets = data.targets(held_out)
        non_constant = scaling.varying(positions)
        seen_classes = [
            code for code, count in enumerate(targets.class_counts) if count
        ]
        if not non_constant or len(seen_classes) == 1:
            return ConstantModel(
                tuple(bool(count) / len(seen_classes) for count in targets.class_counts)
            )
        class_code = data.class_code
        train_df = data.part(held_out).select(
            scaling.standardised(non_constant).alias("features"),
            "icustay_id",
            (array_position(lit(seen_classes), class_code) - 1).alias("label"),
            lit(balanced_weights(targets.class_counts))[class_code].alias("weight"),
        )
        axes = _preconditioning_axes(_with_vectors(train_df), self.penalty / targets.n)
        model = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            standardization=False,
            regParam=self.penalty / targets.n,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(
            prepare_solver_input(
                _with_vectors(_rotate_features(train_df, axes)), solver_tasks(targets.n)
            )
        )
        params = zip(
            model.interceptVector.toArray().tolist(),
            (model.coefficientMatrix.toArray() @ axes.T).tolist(),
        )
        scores = {
            code: LinearScore(intercept, tuple(weights))
            for code, (intercept, weights) in zip(seen_classes, params)
        }
        unseen = LinearScore(float("-inf"), (0.0,) * len(non_constant))
        return LogisticModel(
            scaling,
            non_constant,
            tuple(scores.get(code, unseen) for code in range(len(CLASS_NAMES))),
        )


def _with_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))


def _rotate_features(df: DataFrame, axes: np.ndarray) -> DataFrame:
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                0,
                "features",
                from_matrix(to_matrix(batch["features"], np.float64) @ axes),
            )

    return df.mapInArrow(rotate, df.schema)


def _preconditioning_axes(vectors_df: DataFrame, penalty: float) -> np.ndarray:
    """Return a feature rotation that avoids most L-BFGS iterations without changing the penalty or the optimum.

    MLlib scales each input to unit variance, which equalises the curvature of the loss along principal axes.
    It would also inflate the penalty on low-variance axes, so those are mixed with a Hartley transform until
    their shared variance outweighs the penalty.
    """
    variances, axes = principal_axes(vectors_df)
    tail_means = variances[::-1].cumsum() / np.arange(1, len(variances) + 1)
    n_mixed = min(
        len(variances),
        np.count_nonzero(tail_means < VARIANCE_PER_PENALTY * penalty) + 1,
    )
    angles = 2 * np.pi * np.outer(range(n_mixed), range(n_mixed)) / n_mixed
    return np.hstack(
        [
            axes[:, :-n_mixed],
            axes[:, -n_mixed:] @ (np.cos(angles) + np.sin(angles)) / n_mixed**0.5,
        ]
    )
