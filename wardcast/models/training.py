"""Shared infrastructure for supervised models: training data, fit requests and prediction.

A study fits well over a hundred models on overlapping subsets of one table, so fit requests are
batched and run concurrently, and shared preprocessing is computed once.
"""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from threading import BoundedSemaphore, Lock
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_position,
    avg,
    col,
    explode,
    get,
    lit,
    stddev_pop,
    struct,
    when,
)

from wardcast.functions.lengths import (
    CLASS_THRESHOLDS,
    PROBABILITY_COLUMNS,
    ClassEdges,
    class_code,
    class_name,
)
from wardcast.functions.literals import array_literal
from wardcast.models.vectors import feature_vector
from wardcast.operators.joins import union_all
from wardcast.operators.preprocess import Scaling, class_counts, fit_scalings
from wardcast.runtime import MAX_CONCURRENT_JOBS, checkpoint, run_concurrently

Member = TypeVar("Member")

# MLlib's iterative solvers run one job per iteration, so smaller tasks are not worth the scheduling overhead.
MIN_SOLVER_TASK_ROWS = 20_000


class Task(Enum):
    """Whether a model predicts length of stay in days or as a class."""

    REGRESSION = "regression"
    CLASSIFICATION = "classification"


class TargetSummary(NamedTuple):
    """Length-of-stay summary statistics for a training split."""

    mean_days: float | None
    class_counts: list[int]
    deviation_days: float | None

    @property
    def n(self) -> int:
        return sum(self.class_counts)


class TrainingData:
    """Training stays with cached target statistics and preprocessing results.

    ``rows`` has ``icustay_id``, ``los_icu_days``, ``features`` and, if ``folds`` is given, ``fold``.
    Each training split is identified by its held-out fold; None selects the full training set.
    """

    def __init__(
        self, rows: DataFrame, folds: int = 0, edges: ClassEdges = CLASS_THRESHOLDS
    ) -> None:
        self.rows = rows if folds else rows.withColumn("fold", lit(0))
        self.folds = folds
        self.edges = edges
        self.class_code = class_code("los_icu_days", edges)
        self._parts = {None: lit(True)} | {
            fold: col("fold") != fold for fold in range(folds)
        }
        self._targets: dict[int | None, TargetSummary] = {}
        self._scalings: dict[int | None, Scaling] = {}
        self._vectors: dict[tuple, DataFrame] = {}
        self._slots: BoundedSemaphore | None = None
        self._lock = Lock()

    def part(self, held_out: int | None) -> DataFrame:
        """Return the training split that excludes the held-out fold."""
        return self.rows.filter(self._parts[held_out])

    def targets(self, held_out: int | None) -> TargetSummary:
        """Return a training split's target statistics. All splits are aggregated together on first use."""
        with self._lock:
            if not self._targets:
                summaries = self.rows.agg(
                    *map(self._summarise_targets, self._parts.values())
                ).first()
                self._targets = {
                    fold: TargetSummary(*summary)
                    for fold, summary in zip(self._parts, summaries)
                }
        return self._targets[held_out]

    def scaling(self, held_out: int | None) -> Scaling:
        """Return a training split's medians and scales. All splits are fitted together on first use."""
        with self._lock:
            if not self._scalings:
                self._scalings = fit_scalings(self.rows, self.folds)
        return self._scalings[held_out]

    def vectors(
        self,
        positions: tuple[int, ...],
        held_out: int | None,
        standardise: bool,
        n_partitions: int | None = None,
        padding: int = 0,
    ) -> DataFrame:
        """Return a split's imputed feature vectors via ``prepare_solver_input``, cached for reuse across models."""
        scaling = self.scaling(held_out)
        n_partitions = n_partitions or solver_tasks(self.targets(held_out).n)
        cache_key = (positions, held_out, standardise, n_partitions, padding)
        with self._lock:
            if cache_key not in self._vectors:
                vector = feature_vector(scaling, positions, standardise, padding)
                rows = self.part(held_out).select(
                    "icustay_id", "los_icu_days", vector.alias("features")
                )
                self._vectors[cache_key] = prepare_solver_input(rows, n_partitions)
        return self._vectors[cache_key]

    def solver_slots(self) -> BoundedSemaphore:
        """Return the semaphore that limits concurrent solvers on this data across all phases of a study."""
        n_rows = self.targets(None).n
        with self._lock:
            self._slots = self._slots or BoundedSemaphore(
                max_concurrent_solvers(self.rows, n_rows)
            )
        return self._slots

    def _summarise_targets(self, in_split: Column) -> Column:
        days = when(in_split, col("los_icu_days"))
        return struct(
            avg(days), class_counts(when(in_split, self.class_code)), stddev_pop(days)
        )


class Model(ABC):
    """A fitted model that outputs an array of doubles: one length of stay, or one probability per class."""

    @classmethod
    @abstractmethod
    def apply_all(cls, rows: DataFrame, models: Mapping[int, Model]) -> DataFrame:
        """Add an ``output`` column by scoring each row with the model of this class identified by ``model_no``."""

    def importances(self) -> dict[int, float]:
        """Return the split gain by feature position, or an empty dict for models without splits."""
        return {}


def lookup_by_model(values: Mapping[int, object], sql_type: str) -> Column:
    """Look up a literal by each row's ``model_no``, so one expression can handle any number of models."""
    return get(
        array_literal(map(values.get, range(max(values) + 1)), sql_type), "model_no"
    )


@dataclass(frozen=True)
class ConstantModel(Model):
    """A model with the same output for every stay. Predictions are null if ``values`` is empty."""

    values: tuple[float, ...] = ()

    @classmethod
    def apply_all(
        cls, rows: DataFrame, models: Mapping[int, ConstantModel]
    ) -> DataFrame:
        values = {model_no: model.values for model_no, model in models.items()}
        return rows.withColumn("output", lookup_by_model(values, "array<double>"))


class FitRequest(NamedTuple):
    """A request to train ``learner`` on the features at ``positions``, optionally holding out one fold."""

    learner: Learner
    positions: tuple[int, ...] = ()
    held_out: int | None = None


class FitResult(NamedTuple):
    """A fitted model and its fit time in seconds."""

    model: Model
    seconds: float


class Learner(ABC):
    """Base class for a training algorithm and its hyperparameters."""

    task: Task
    uses_features = True

    @classmethod
    @abstractmethod
    def fit_all(
        cls, data: TrainingData, requests: Sequence[FitRequest]
    ) -> list[FitResult]:
        """Fit a batch of requests for learners of this class. Each request has at least one training row."""


class IndependentLearner(Learner):
    """A learner whose fits are independent and run as concurrent Spark jobs."""

    @abstractmethod
    def fit(
        self, data: TrainingData, positions: Sequence[int], held_out: int | None
    ) -> Model:
        """Fit one model."""

    @classmethod
    def fit_all(
        cls, data: TrainingData, requests: Sequence[FitRequest]
    ) -> list[FitResult]:
        def fit_with_timing(request: FitRequest) -> FitResult:
            start_time = time.perf_counter()
            return FitResult(
                request.learner.fit(data, request.positions, request.held_out),
                time.perf_counter() - start_time,
            )

        return run_concurrently(
            data.rows.sparkSession,
            fit_with_timing,
            requests,
            max_concurrent_solvers(data.rows, data.targets(None).n),
        )


def solver_tasks(n_rows: int) -> int:
    """Return the number of Spark tasks an iterative solver should use for ``n_rows`` rows."""
    return n_rows // MIN_SOLVER_TASK_ROWS + 1


def prepare_solver_input(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition the stays into one partition per solver task and checkpoint them.

    Solvers draw random numbers row by row, so partitioning and sorting by id makes results independent of input order.
    """
    return checkpoint(
        rows.repartition(n_partitions, "icustay_id").sortWithinPartitions("icustay_id")
    )


def max_concurrent_solvers(rows: DataFrame, n_rows: int) -> int:
    """Return the solver concurrency limit: just enough to saturate the cores, as each caches its own input.

    At least one solver per class is allowed. Otherwise the last class would be fitted alone, leaving the cores
    idle between its jobs.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(
        MAX_CONCURRENT_JOBS,
        max(
            len(PROBABILITY_COLUMNS), 2 + cores * MIN_SOLVER_TASK_ROWS // max(n_rows, 1)
        ),
    )


def train(data: TrainingData, requests: Sequence[FitRequest]) -> list[FitResult]:
    """Fit all requested models and return the results in request order. Any failure aborts the job."""
    trainable = [
        (model_no, request)
        for model_no, request in enumerate(requests)
        if data.targets(request.held_out).n
    ]
    requests_by_type = _group_by_type(
        (model_no, request, type(request.learner)) for model_no, request in trainable
    )

    def fit_group(learner_cls: type[Learner]) -> dict[int, FitResult]:
        return dict(
            zip(
                requests_by_type[learner_cls],
                learner_cls.fit_all(data, list(requests_by_type[learner_cls].values())),
            )
        )

    results: dict[int, FitResult] = {}
    for group_results in run_concurrently(
        data.rows.sparkSession, fit_group, requests_by_type
    ):
        results |= group_results
    return [
        results.get(model_no, FitResult(ConstantModel(), 0.0))
        for model_no in range(len(requests))
    ]


def predict(
    rows: DataFrame,
    models: Sequence[Model],
    task: Task,
    selected_models: Column | None = None,
) -> DataFrame:
    """Return one row per input row and model, with ``model_no`` and the task's prediction columns.

    ``selected_models`` is an array column of the model numbers to apply to each row; all are applied by default.
    The predicted class is the most probable one, with ties broken in favour of the shorter stay.
    """
    models_by_type = _group_by_type(
        (model_no, model, type(model)) for model_no, model in enumerate(models)
    )

    def predict_group(model_cls: type[Model]) -> DataFrame:
        model_nos = array_literal(models_by_type[model_cls], "int")
        exploded = rows.withColumn(
            "model_no",
            explode(
                model_nos
                if selected_models is None
                else array_intersect(selected_models, model_nos)
            ),
        )
        return model_cls.apply_all(exploded, models_by_type[model_cls]).drop("features")

    if task is Task.REGRESSION:
        columns = {"predicted_days": get("output", 0)}
    else:
        columns = {
            "predicted_class": class_name(
                array_position("output", array_max("output")) - 1
            )
        }
        columns |= {
            name: get("output", code) for code, name in enumerate(PROBABILITY_COLUMNS)
        }
    return (
        union_all(map(predict_group, models_by_type))
        .withColumns(columns)
        .drop("output")
    )


def _group_by_type(
    items: Iterable[tuple[int, Member, type]],
) -> dict[type, dict[int, Member]]:
    groups: dict[type, dict[int, Member]] = defaultdict(dict)
    for index, item, item_type in items:
        groups[item_type][index] = item
    return groups
