"""Tests for baselines and linear models against closed-form solutions and optima computed in NumPy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import logistic_probabilities, ridge_days
from tests.hospital import DAY, Hospital, make_edge_case_hospital
from tests.support import collect_by_stay, tuples
from wardcast.functions.lengths import CLASS_NAMES, PROBABILITY_COLUMNS
from wardcast.models.baselines import MajorityBaseline
from wardcast.models.linear import Logistic, Ridge
from wardcast.models.training import FitRequest, TrainingData, predict, train
from wardcast.plans.study import Study
from wardcast.queries import live, models


def probability_matrix(predictions):
    return np.column_stack([predictions[name] for name in PROBABILITY_COLUMNS])


def fit_and_predict(spark, learner, features, los_days):
    columns = {
        "icustay_id": np.arange(len(los_days)),
        "los_icu_days": np.array(los_days, float),
    }
    df = spark.createDataFrame(
        pa.table(columns | {"features": pa.array(features, pa.list_(pa.float32()))})
    )
    (fitted,) = train(
        TrainingData(df), [FitRequest(learner, tuple(range(len(features[0]))))]
    )
    return collect_by_stay(predict(df, [fitted.model], learner.task))


@pytest.fixture(scope="module")
def stays(odd_study):
    return collect_by_stay(odd_study.examples)


def test_mean_baseline_predicts_train_mean(spark, odd_dir, stays):
    predictions = collect_by_stay(models.baseline_mean(spark, odd_dir))
    assert list(predictions["split"]) == list(stays["split"])
    assert predictions["predicted_days"] == pytest.approx(
        stays["los_icu_days"][stays["split"] == "train"].mean()
    )


def test_majority_baseline_predicts_most_frequent_train_class(spark, odd_dir, stays):
    majority_class = max(
        CLASS_NAMES, key=list(stays["los_class"][stays["split"] == "train"]).count
    )
    predictions = collect_by_stay(models.baseline_majority(spark, odd_dir))
    assert set(predictions["predicted_class"]) == {majority_class}
    assert (
        probability_matrix(predictions)
        == [name == majority_class for name in CLASS_NAMES]
    ).all()


def test_majority_baseline_breaks_ties_by_shorter_los_class(spark):
    predictions = fit_and_predict(spark, MajorityBaseline(), [[0]] * 5, [1, 5, 5, 9, 9])
    assert set(predictions["predicted_class"]) == {"medium"}


def test_ridge_matches_closed_form_solution(spark, odd_dir, stays):
    expected = ridge_days(
        stays["features"], stays["los_icu_days"], stays["split"] == "train"
    )
    assert collect_by_stay(models.ridge(spark, odd_dir))[
        "predicted_days"
    ] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("features", "days"), [([[1], [2], [4]], [1.1] * 3), ([[1, None]] * 3, [1, 2, 6])]
)
def test_ridge_falls_back_to_mean_for_constant_target_or_features(
    spark, features, days
):
    assert fit_and_predict(spark, Ridge(), features, days)[
        "predicted_days"
    ] == pytest.approx(np.mean(days))


def test_logistic_converges_to_optimum(spark, odd_dir, stays):
    expected = logistic_probabilities(
        stays["features"], stays["los_icu_days"], stays["split"] == "train"
    )
    predictions = collect_by_stay(models.logistic(spark, odd_dir))
    assert probability_matrix(predictions) == pytest.approx(expected, abs=2e-3)
    assert list(predictions["predicted_class"]) == [
        CLASS_NAMES[index] for index in probability_matrix(predictions).argmax(axis=1)
    ]


def test_logistic_converges_to_optimum_with_many_correlated_features(large_study):
    stays = collect_by_stay(large_study.examples)
    expected = logistic_probabilities(
        stays["features"], stays["los_icu_days"], stays["split"] == "train"
    )
    predictions = collect_by_stay(
        predict(large_study.examples, large_study.refit(Logistic()), Logistic.task)
    )
    assert probability_matrix(predictions) == pytest.approx(expected, abs=2e-3)


@pytest.mark.parametrize(
    ("days", "absent"), [([1, 2, 9, 9], [1]), ([5, 5, 5, 5], [0, 2])]
)
def test_class_absent_from_training_has_zero_probability(spark, days, absent):
    probabilities = probability_matrix(
        fit_and_predict(spark, Logistic(), [[1], [2], [3], [4]], days)
    )
    assert not probabilities[:, absent].any()
    assert probabilities.sum(axis=1) == pytest.approx(1)


def test_out_of_fold_predictions_refit_pipeline_without_held_out_fold(
    spark, odd_dir, stays
):
    predictions = collect_by_stay(models.out_of_fold_predictions(spark, odd_dir))
    assert set(predictions["predicted_days"][stays["split"] == "test"]) == {None}
    for fold in range(5):
        is_held_out = stays["fold"] == fold
        is_train = (stays["split"] == "train") & (stays["fold"] != fold)
        expected = ridge_days(stays["features"], stays["los_icu_days"], is_train)
        assert predictions["predicted_days"][is_held_out].astype(
            float
        ) == pytest.approx(expected[is_held_out], abs=1e-6)
        assert predictions["baseline_days"][is_held_out].astype(float) == pytest.approx(
            stays["los_icu_days"][is_train].mean()
        )


def test_out_of_cohort_scoring_matches_feature_matrix_predictions(
    spark, odd_dir, odd_study, stays, tmp_path
):
    hospital = make_edge_case_hospital()
    open_stay_ids = {
        row["icustay_id"] for row in hospital.rows["icustays"] if not row["outtime"]
    }
    for row in hospital.rows["icustays"]:
        if row["intime"] and row["icustay_id"] not in stays["icustay_id"]:
            row["outtime"] = row["intime"] + 2 * DAY
    matrix = Study(spark, hospital.write(tmp_path)).matrix
    expanded_cohort = collect_by_stay(matrix.rows)
    features = expanded_cohort["features"][
        :, [matrix.layout.names.index(name) for name in odd_study.matrix.layout.names]
    ]
    expected_days = ridge_days(
        features,
        expanded_cohort["los_icu_days"],
        np.isin(expanded_cohort["icustay_id"], stays["icustay_id"]),
    )
    expected = dict(zip(expanded_cohort["icustay_id"].tolist(), expected_days))

    predictions = dict(
        tuples(models.score_open_stays(spark, odd_dir).drop("subject_id"))
    )
    assert predictions and predictions == pytest.approx(
        {stay_id: expected[stay_id] for stay_id in open_stay_ids & expected.keys()},
        abs=1e-5,
    )
    streamed_df = live.stream_los_scoring(spark, odd_dir).select(
        "icustay_id", "predicted_days"
    )
    assert dict(tuples(streamed_df)) == pytest.approx(expected, abs=1e-5)


def test_returns_no_predictions_without_training_stays(spark, tmp_path):
    hospital = Hospital()
    hospital.stay(1, None)
    hospital.vital(1)
    assert models.score_open_stays(spark, hospital.write(tmp_path)).isEmpty()
