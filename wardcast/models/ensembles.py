"""Random forests and gradient-boosted trees. Split finding uses all training stays."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, gcd, sqrt

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, concat, lit

from wardcast.functions.literals import array_literal
from wardcast.models.forests import fit_forest
from wardcast.models.mllib import MLlibLearner
from wardcast.models.training import (
    FitRequest,
    FitResult,
    Task,
    TrainingData,
    solver_tasks,
)
from wardcast.runtime import checkpoint, run_concurrently

# A forest is split into at most this many equal-sized subforests, which are trained concurrently.
N_SUBFORESTS = 6
# MLlib shuffles a histogram per feature and node of a regression forest, which is too expensive above this row count.
MLLIB_FOREST_ROWS = 2_000
# Soft task limits per estimator when run alone or concurrently. At the limit, task size grows before task count does.
LONE_TASKS, SIDE_BY_SIDE_TASKS = 12, 6
MAX_TASK_ROWS = 500_000
# Weight of a synthetic row group relative to all stays, and enough marker features for one to survive subsampling.
DECOY_WEIGHT, DECOY_MARKS = 1e-9, 12


@dataclass(frozen=True, kw_only=True)
class TreeLearner(MLlibLearner):
    """Hyperparameters shared by forests and boosting. Split candidates are the edges of ``bins`` quantile bins."""

    trees: int = 300
    max_depth: int
    min_leaf_rows: int
    bins: int = 32
    seed: int = 42

    def tasks(self, n_rows: int) -> int:
        """Return the task count, kept low because each task shuffles a full histogram per node regardless of size."""
        task_limit = (
            SIDE_BY_SIDE_TASKS
            if self.one_vs_rest or len(self.estimators()) > 1
            else LONE_TASKS
        )
        return max(min(solver_tasks(n_rows), task_limit), ceil(n_rows / MAX_TASK_ROWS))

    def _shape(self) -> dict[str, int]:
        return {
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.bins,
        }


@dataclass(frozen=True, kw_only=True)
class Forest(TreeLearner):
    """Random forest that averages deep trees trained on bootstrap samples.

    Regression trees consider all features; classification trees sample sqrt(n_features) of them at each
    split. Above ``MLLIB_FOREST_ROWS`` stays, regression uses ``fit_forest`` instead of MLlib, with the same
    hyperparameters but its own bootstrap samples and bin edges.
    """

    max_depth: int = 30
    min_leaf_rows: int = 4

    def estimators(self) -> list[Estimator]:
        is_regression = self.task is Task.REGRESSION
        n_subforests = gcd(self.trees, N_SUBFORESTS)
        estimator_cls, strategy = (
            (RandomForestRegressor, "all")
            if is_regression
            else (RandomForestClassifier, "sqrt")
        )
        params = {
            "numTrees": self.trees // n_subforests,
            "featureSubsetStrategy": strategy,
            **self._shape(),
        }
        # Without cached node IDs, every job sends the partially built trees to each of its tasks.
        params["cacheNodeIds"] = True
        # MLlib adds the partition index to the seed, so space the subforest seeds far apart.
        return [
            estimator_cls(seed=self.seed + (i << 32), **params)
            for i in range(n_subforests)
        ]

    @classmethod
    def fit_all(
        cls, data: TrainingData, requests: Sequence[FitRequest]
    ) -> list[FitResult]:
        def needs_custom_fit(request: FitRequest) -> bool:
            is_large = (
                request.learner.task is Task.REGRESSION
                and data.targets(request.held_out).n > MLLIB_FOREST_ROWS
            )
            return is_large and bool(
                data.scaling(request.held_out).varying(request.positions)
            )

        def fit_custom(request: FitRequest) -> FitResult:
            with data.solver_slots():
                start_time = time.perf_counter()
                return FitResult(
                    fit_forest(data, request), time.perf_counter() - start_time
                )

        custom_results = iter(
            run_concurrently(
                data.rows.sparkSession, fit_custom, filter(needs_custom_fit, requests)
            )
        )
        mllib_results = iter(
            super().fit_all(
                data, [request for request in requests if not needs_custom_fit(request)]
            )
        )
        return [
            next(custom_results if needs_custom_fit(request) else mllib_results)
            for request in requests
        ]


@dataclass(frozen=True, kw_only=True)
class Boosting(TreeLearner):
    """Gradient boosting. The learning rate is halved as MLlib's gradients are twice a Newton step for both losses."""

    max_depth: int = 5
    min_leaf_rows: int = 20
    learning_rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 1.0

    def _settings(self) -> dict[str, object]:
        """Return MLlib params. ``trees`` excludes the first tree, an initial estimate with no shrinkage."""
        return {
            "maxIter": self.trees + 1,
            "stepSize": self.learning_rate / 2,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "seed": self.seed,
            **self._shape(),
        }


@dataclass(frozen=True, kw_only=True)
class BoostedClassifier(Boosting):
    """One-vs-rest gradient boosting with log loss. The initial tree shifts the log-odds by at most 2."""

    task: Task = Task.CLASSIFICATION
    one_vs_rest: bool = True

    def estimators(self) -> list[Estimator]:
        return [GBTClassifier(**self._settings())]


@dataclass(frozen=True, kw_only=True)
class BoostedRegressor(Boosting):
    """Gradient boosting with squared error loss, initialised at the mean length of stay.

    The first tree has no shrinkage, so it would overfit the longest stays in a way later trees cannot correct. To
    prevent this, one group of synthetic (decoy) rows is added per tree level, identified by extra marker features.
    Their labels are so extreme that the first tree uses every split to isolate them, leaving all real stays in one
    leaf. After that they have zero residual and negligible weight, though they still count towards ``min_leaf_rows``
    in the leaf containing the median feature values.
    """

    task: Task = Task.REGRESSION

    def estimators(self) -> list[Estimator]:
        return [GBTRegressor(weightCol="weight", **self._settings())]

    def padding(self) -> int:
        """Return the marker feature count. Each tree level scans them, so use one unless features are subsampled."""
        return DECOY_MARKS if self.feature_share < 1 else 1

    def examples(self, data: TrainingData, request: FitRequest) -> DataFrame:
        scaling = data.scaling(request.held_out)
        targets = data.targets(request.held_out)
        medians = [
            scaling.scales[position].median
            for position in scaling.varying(request.positions)
        ]
        rows_per_group = ceil((2 * self.min_leaf_rows + 20) / self.row_share)
        group_id = col("id") % self.max_depth + 1
        # The gain from isolating the first group is 100 times the stays' total variance, and grows with each group.
        label_offset = (
            10
            * (targets.deviation_days or 1.0)
            / sqrt(DECOY_WEIGHT)
            * F.pow(lit(4), group_id - 1)
        )
        features = concat(
            array_literal(medians, "double"),
            array_repeat(group_id.cast("double"), self.padding()),
        )
        synthetic_df = data.rows.sparkSession.range(
            self.max_depth * rows_per_group, numPartitions=1
        ).select(
            targets.mean_days + label_offset,
            array_to_vector(features),
            lit(DECOY_WEIGHT * targets.n / rows_per_group),
        )
        marker_attrs = [
            {"idx": len(medians) + i, "num_vals": self.max_depth + 1}
            for i in range(self.padding())
        ]
        metadata = {
            "ml_attr": {
                "num_attrs": len(medians) + self.padding(),
                "attrs": {"nominal": marker_attrs},
            }
        }
        train_df = (
            super()
            .examples(data, request)
            .union(synthetic_df)
            .withMetadata("features", metadata)
        )
        # Checkpoint because MLlib reads its input three times and serialises the lineage with every job.
        return checkpoint(train_df.coalesce(self.tasks(targets.n)))
