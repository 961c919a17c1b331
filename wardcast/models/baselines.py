"""Constant baselines that every other model must outperform."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from wardcast.models.training import (
    ConstantModel,
    IndependentLearner,
    Task,
    TrainingData,
)


@dataclass(frozen=True)
class MeanBaseline(IndependentLearner):
    """Always predicts the mean length of stay in the training data."""

    task = Task.REGRESSION
    uses_features = False

    def fit(
        self, data: TrainingData, positions: Sequence[int], held_out: int | None
    ) -> ConstantModel:
        return ConstantModel((data.targets(held_out).mean_days,))


@dataclass(frozen=True)
class MajorityBaseline(IndependentLearner):
    """Always predicts the most frequent training class. Ties go to the shorter-stay class."""

    task = Task.CLASSIFICATION
    uses_features = False

    def fit(
        self, data: TrainingData, positions: Sequence[int], held_out: int | None
    ) -> ConstantModel:
        counts = data.targets(held_out).class_counts
        majority_class = counts.index(max(counts))
        return ConstantModel(
            tuple(float(label == majority_class) for label in range(len(counts)))
        )
