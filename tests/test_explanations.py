"""Tests for per-feature prediction contributions against the closed-form ridge solution."""

import numpy as np
import pytest

from tests.brute_force import standardised
from tests.support import assert_same_rows, tuples
from wardcast.queries.cohort import icu_cohort
from wardcast.queries.models import explain_predictions, score_open_stays


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_contributions_match_ridge_terms_and_are_ranked_by_magnitude(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    explanations = explain_predictions(spark, data_dir).toArrow().to_pandas()
    stays = explanations.groupby("icustay_id").first()
    pivoted = explanations.pivot(index="icustay_id", columns="feature")
    is_closed = ~stays.is_open.to_numpy()
    los_by_stay = dict(
        tuples(icu_cohort(spark, data_dir).select("icustay_id", "los_icu_days"))
    )
    los_days = np.array([los_by_stay[stay_id] for stay_id in stays.index[is_closed]])

    scaled = standardised(pivoted["value"].to_numpy(float), is_closed)
    weights = np.linalg.solve(
        scaled[is_closed].T @ scaled[is_closed] + np.eye(scaled.shape[1]),
        scaled[is_closed].T @ los_days,
    )
    np.testing.assert_allclose(pivoted["contribution"], scaled * weights, atol=1e-5)
    np.testing.assert_allclose(explanations.base_days, los_days.mean())
    np.testing.assert_allclose(
        stays.predicted_days,
        los_days.mean() + pivoted["contribution"].sum(axis=1),
        atol=1e-8,
    )

    ordered = explanations.assign(
        magnitude=-explanations.contribution.abs()
    ).sort_values(["magnitude", "feature"])
    assert (ordered.groupby("icustay_id").cumcount() + 1 == ordered["rank"]).all()
    scored_df = score_open_stays(spark, data_dir).select("icustay_id", "predicted_days")
    assert_same_rows(stays.predicted_days[~is_closed].items(), tuples(scored_df))


def test_returns_no_explanations_without_training_stays(spark, empty_dir):
    assert explain_predictions(spark, empty_dir).collect() == []
