"""Tests for the feature vectors passed to MLlib. All feature values are synthetic."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression

from tests.brute_force import ridge_days
from tests.support import collect_by_stay, get_physical_plan, session_settings
from wardcast.functions.arrays import array_take
from wardcast.models.linear import Ridge
from wardcast.models.training import Task, TrainingData, predict
from wardcast.models.vectors import feature_vector
from wardcast.operators.preprocess import FeatureScale, Scaling
from wardcast.runtime import checkpoint


@pytest.mark.parametrize(
    ("standardise", "padding"), [(False, 0), (False, 3), (True, 0), (True, 1)]
)
def test_vector_matches_imputed_or_standardised_features(spark, standardise, padding):
    scales = {
        0: FeatureScale(0.1, 0.3, 0.7),
        2: FeatureScale(5.0, 5.0, 0.0),
        3: FeatureScale(1.5, 1.0, 2.0),
    }
    features = "array(if(id % 3 = 0, NULL, id / 7), NULL, 5, get(array(double('NaN'), NULL, -id), int(id % 3)))"
    df = spark.range(25, numPartitions=3).filter("id > 8")
    df = df.selectExpr(
        "id AS icustay_id", f"CAST({features} AS array<float>) AS features"
    )
    scaling, indices = Scaling(9, scales), (3, 0, 2)
    columns = {
        "expected": (
            scaling.standardised(indices) if standardise else scaling.filled(indices)
        ),
        "vector": vector_to_array(
            feature_vector(scaling, indices, standardise, padding)
        ),
    }
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result = collect_by_stay(df.withColumns(columns))
    np.testing.assert_array_equal(
        result["vector"], np.hstack([result["expected"], np.zeros((16, padding))])
    )


def test_ridge_builds_vectors_with_arrow_udf(spark, monkeypatch):
    plans, original_fit = [], LinearRegression.fit

    def fit_spy(estimator, train_df):
        plans.append(get_physical_plan(train_df))
        return original_fit(estimator, train_df)

    monkeypatch.setattr(LinearRegression, "fit", fit_spy)
    features = "array(float(id % 7), if(id % 4 = 0, NULL, float(id % 5))) AS features"
    df = spark.range(60).selectExpr(
        "id AS icustay_id", "double(2 + id % 7 + id % 3) AS los_icu_days", features
    )
    model = Ridge().fit(TrainingData(df), (0, 1), None)
    (plan,) = plans
    assert "ArrowEvalPython" in plan and "lambdafunction" not in plan
    inputs = collect_by_stay(df)
    expected = ridge_days(inputs["features"], inputs["los_icu_days"], np.ones(60, bool))
    np.testing.assert_allclose(
        collect_by_stay(predict(df, [model], Task.REGRESSION))["predicted_days"],
        expected,
        atol=1e-8,
    )


def test_fit_does_not_require_checkpoint_after_feature_selection(spark):
    features = "array(float(0), float(id % 7)) AS features"
    df = checkpoint(
        spark.range(70).selectExpr(
            "id AS icustay_id", "double(2 + id % 7) AS los_icu_days", features
        )
    )
    model = Ridge().fit(
        TrainingData(df.withColumn("features", array_take(df.features, [1]))),
        (0,),
        None,
    )
    assert (model.scores[0].intercept, *model.scores[0].coefficients) == pytest.approx(
        (5, 2 * 70 / 71)
    )
