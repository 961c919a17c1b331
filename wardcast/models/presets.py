"""Model presets and the hyperparameter search space for a study."""

from __future__ import annotations

import random
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from wardcast.models.baselines import MajorityBaseline, MeanBaseline
from wardcast.models.ensembles import BoostedClassifier, BoostedRegressor, Forest
from wardcast.models.linear import Logistic, Ridge
from wardcast.models.training import Learner, Task

# Candidate values for the random search over the boosted regressor's hyperparameters.
SEARCH_SPACE = {
    "rounds": (200, 400),
    "learning_rate": (0.01, 0.03, 0.05, 0.1),
    "leaves": (15, 31, 63),
    "min_leaf_rows": (10, 20, 40),
    "row_share": (0.7, 0.8, 1.0),
    "feature_share": (0.7, 0.8, 1.0),
}
N_SEARCH_SAMPLES = 12


class Hyperparameters(NamedTuple):
    """One hyperparameter combination from the search space."""

    rounds: int
    learning_rate: float
    leaves: int
    min_leaf_rows: int
    row_share: float
    feature_share: float

    def learner(self, seed: int) -> BoostedRegressor:
        """Build the boosted regressor. Trees grow level-wise, so 15, 31 and 63 leaves map to depths 4, 5 and 6."""
        return BoostedRegressor(
            trees=self.rounds,
            learning_rate=self.learning_rate,
            max_depth=self.leaves.bit_length(),
            min_leaf_rows=self.min_leaf_rows,
            row_share=self.row_share,
            feature_share=self.feature_share,
            seed=seed,
        )


def sample_hyperparameters(
    seed: int, n_samples: int = N_SEARCH_SAMPLES
) -> list[Hyperparameters]:
    """Sample the search space without replacement. The result is deterministic for a given seed."""
    grid = [
        Hyperparameters(**dict(zip(SEARCH_SPACE, values)))
        for values in product(*SEARCH_SPACE.values())
    ]
    return random.Random(seed).sample(grid, n_samples)


@dataclass(frozen=True)
class Lineup:
    """The learners to compare, keyed by name, and the search candidates, keyed by hyperparameters."""

    learners: Mapping[str, Learner]
    search: Mapping[Hyperparameters, Learner]

    def of(self, task: Task) -> dict[str, Learner]:
        """Return the learners for the given task."""
        return {
            name: learner
            for name, learner in self.learners.items()
            if learner.task is task
        }


def standard_lineup(seed: int = 42, n_samples: int = N_SEARCH_SAMPLES) -> Lineup:
    """Build a baseline, a linear model, a forest and three boosting presets per task, plus search candidates."""
    subsample_params = {"row_share": 0.8, "feature_share": 0.8}
    deep_params = {"trees": 400, "max_depth": 6, "min_leaf_rows": 1, **subsample_params}
    learners = {
        "baseline_mean": MeanBaseline(),
        "ridge": Ridge(),
        "forest_regressor": Forest(task=Task.REGRESSION, seed=seed),
        "gbt_regressor": BoostedRegressor(seed=seed),
        "gbt_deep_regressor": BoostedRegressor(seed=seed, **deep_params),
        "gbt_light_regressor": BoostedRegressor(
            seed=seed, trees=400, **subsample_params
        ),
        "baseline_majority": MajorityBaseline(),
        "logistic": Logistic(),
        "forest_classifier": Forest(task=Task.CLASSIFICATION, seed=seed, balanced=True),
        "gbt_classifier": BoostedClassifier(seed=seed, balanced=True),
        "gbt_light_classifier": BoostedClassifier(seed=seed, trees=400, balanced=True),
        "gbt_deep_classifier": BoostedClassifier(seed=seed, **deep_params),
    }
    return Lineup(
        learners,
        {
            params: params.learner(seed)
            for params in sample_hyperparameters(seed, n_samples)
        },
    )
