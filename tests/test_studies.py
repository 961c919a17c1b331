"""End-to-end tests of a study with the standard models, checking that its outputs are consistent."""

import numpy as np
import pytest
from wardcast.config import ClusterConfig, StudyConfig
from wardcast.models.baselines import MajorityBaseline, MeanBaseline
from wardcast.models.ensembles import Forest
from wardcast.models.presets import Lineup, Hyperparameters
from wardcast.models.selection import (
    NO_LABS,
    WITH_LABS,
    ModelCandidate,
    compare_lab_ablation,
    cross_validate,
    importance_table,
)
from wardcast.models.training import Task
from wardcast.plans.study import Study

FAST_CLUSTER_CONFIG = StudyConfig(clusters=ClusterConfig(counts=(2,), starts=1))
SMALL_MODEL_SUITE = Lineup(
    {
        "mean": MeanBaseline(),
        "majority": MajorityBaseline(),
        "forest": Forest(task=Task.CLASSIFICATION, trees=10),
    },
    {
        params: params.learner(42)
        for params in (
            Hyperparameters(20, 0.1, 7, 5, 0.8, 0.8),
            Hyperparameters(1, 0.01, 3, 5, 1.0, 1.0),
        )
    },
)


@pytest.fixture(scope="module")
def study(spark, small_dir, lineup, tmp_path_factory):
    return Study(
        spark,
        small_dir,
        lineup=lineup(5),
        cache_dir=str(tmp_path_factory.mktemp("extracts")),
    )


@pytest.mark.parametrize("name", ["gbt_regressor", "logistic"])
def test_lab_features_improve_scores_on_large_cohort(large_study, lineup, name):
    learner = lineup(12).learners[name]
    candidates = [
        ModelCandidate(name, matrix, learner, large_study.positions(matrix))
        for matrix in (WITH_LABS, NO_LABS)
    ]
    scores = cross_validate(large_study.training, candidates, learner.task)
    assert (
        compare_lab_ablation(scores, learner.task, large_study.matrix.layout)
        .first()
        .improvement
        > 0
    )


def test_importance_is_high_for_labs_and_low_for_flags_on_large_cohort(
    spark, large_study, lineup
):
    (model,) = large_study.refit(next(iter(lineup(12).search.values())))
    importance = importance_table(
        spark, large_study.matrix.layout, model.importances()
    ).first()
    assert importance.lab_share > 0.25 and importance.flag_share < 0.1


def test_model_comparison_propagates_fit_errors(odd_study, monkeypatch):
    monkeypatch.setattr(MeanBaseline, "fit", lambda *args: 1 / 0)
    monkeypatch.setattr(odd_study, "lineup", SMALL_MODEL_SUITE)
    with pytest.raises(ZeroDivisionError):
        odd_study.compare(Task.REGRESSION)
