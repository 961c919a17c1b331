"""Tests for evaluation metrics against hand-computed values and brute-force pairwise comparisons."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import tuples
from wardcast.functions.lengths import CLASS_NAMES, PROBABILITY_COLUMNS
from wardcast.functions.literals import literal_table
from wardcast.operators import metrics
from wardcast.operators.auroc import TOLERANCE, approximate_auroc, exact_auroc
from wardcast.queries import forecasts


def make_regression_predictions(spark, actual, predicted):
    rows = [("model", *pair) for pair in zip(actual, predicted)]
    return literal_table(
        spark, rows, "model string, actual_days double, predicted_days double"
    )


def make_class_predictions(spark, actual, predicted):
    rows = [
        (CLASS_NAMES[y_true], CLASS_NAMES[y_pred])
        for y_true, y_pred in zip(actual, predicted)
    ]
    return literal_table(spark, rows, "actual_class string, predicted_class string")


def test_regression_metrics_match_hand_computed_values(spark):
    result = metrics.regression_metrics(
        make_regression_predictions(spark, [1, 2, 5, 10, 20], [2, 2, 3, 7, 12]),
        ["model"],
    ).first()
    assert result[1:] == pytest.approx((5, 2.8, 3.949684, 0.676617, 2, 0.4, 0.6))


@pytest.mark.parametrize(("predicted", "r2"), [([1.1] * 3, 1), ([1.1, 1.1, 2], 0)])
def test_r_squared_with_constant_target(spark, predicted, r2):
    assert (
        metrics.regression_scores(
            make_regression_predictions(spark, [1.1] * 3, predicted)
        )
        .first()
        .r2
        == r2
    )


def test_los_band_lower_bound_is_inclusive(spark):
    bands = metrics.error_by_band(
        make_regression_predictions(spark, [1, 2, 10, 20], [2, 2, 7, 12])
    ).select("band", "mae")
    assert dict(tuples(bands)) == {"0-2": 1, "2-5": 0, "10-20": 3, "20-inf": 8}


def test_classification_metrics_match_hand_computed_values(spark):
    result = metrics.classification_metrics(
        make_class_predictions(spark, [0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 2, 2])
    ).first()
    assert tuple(result) == pytest.approx((6, 2 / 3, 2 / 3, 0.722222, 0.655556, 0.75))


@pytest.mark.parametrize(("actual", "kappa"), [([1, 1, 1], None), ([0, 1, 2], 0)])
def test_kappa_with_constant_predictions(spark, actual, kappa):
    assert (
        metrics.classification_metrics(make_class_predictions(spark, actual, [1, 1, 1]))
        .first()
        .kappa
        == kappa
    )


@pytest.mark.parametrize(
    ("auroc", "tolerance"), [(exact_auroc, 1e-12), (approximate_auroc, TOLERANCE)]
)
def test_auroc_matches_pairwise_concordance(spark, auroc, tolerance):
    rng = np.random.default_rng(2)
    actual = rng.integers(3, size=900)
    signal = (np.eye(3)[actual] + 3 * rng.random((900, 3))) / 4
    continuous = signal[:, 0]
    tied = signal[:, 1].round(1)
    near_constant = 0.5 + 1e-7 * signal[:, 2]
    columns = dict(
        zip(PROBABILITY_COLUMNS, (continuous, tied, near_constant)),
        actual_class=np.array(CLASS_NAMES)[actual],
    )
    expected = {}
    for label, scores in enumerate((continuous, tied, near_constant)):
        expected[CLASS_NAMES[label]] = (
            np.mean(
                np.sign(scores[actual == label, None] - scores[actual != label]) + 1
            )
            / 2
        )
    result = auroc(spark.createDataFrame(pa.table(columns))).collect()
    assert {row.los_class: row.auroc for row in result} == pytest.approx(
        expected, abs=tolerance
    )
    assert result[0].auroc_macro == pytest.approx(
        np.mean([row.auroc for row in result])
    )


def test_approximate_auroc_preserves_exact_counts_and_nulls(spark, odd_dir):
    exact, approximate = (
        sorted(tuples(query(spark, odd_dir)))
        for query in (forecasts.auroc_ovr, forecasts.approx_auroc)
    )
    assert any(None in row for row in exact)
    assert approximate == [pytest.approx(row, abs=TOLERANCE) for row in exact]
