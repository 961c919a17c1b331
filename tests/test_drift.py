"""Tests for feature drift between the train and test splits. The stays defined here are synthetic."""

from math import sqrt

import numpy as np

from tests.support import assert_same_rows, tuples
from wardcast.functions.literals import literal_table
from wardcast.operators.drift import drift_by_feature
from wardcast.operators.features import FeatureMatrix
from wardcast.operators.layout import (
    CATEGORY_COLUMNS,
    FeatureLayout,
    demographic_features,
)

AGE_AND_SEX_LAYOUT = FeatureLayout(
    tuple(demographic_features({column: [] for column in CATEGORY_COLUMNS}))
)


def drift(spark, **features_by_split):
    rows = [
        (split, features)
        for split, feature_vectors in features_by_split.items()
        for features in feature_vectors
    ]
    stays_df = literal_table(spark, rows, "split string, features array<float>")
    return tuples(drift_by_feature(FeatureMatrix(stays_df, AGE_AND_SEX_LAYOUT)))


def test_drift_is_measured_relative_to_train_split(spark):
    actual = drift(
        spark,
        train=[[40, 1], [50, 1], [60, 1]],
        test=[[60, 0], [80, None]],
        unused=[[5, 0]],
    )
    expected = [
        ("age_years", 3, 2, 0.0, 0.0, 50.0, 70.0, 10.0, sqrt(200), 2.0, 0.0, 0.5),
        ("is_male", 3, 2, 0.0, 0.5, 1.0, 0.0, 0.0, None, None, 0.5, 1.0),
    ]
    assert_same_rows(actual, expected)


def test_all_values_are_unseen_when_train_split_is_empty(spark):
    expected = [
        ("age_years", None, 1, None, 0.0, None, 60.0, None, None, None, None, 1.0),
        ("is_male", None, 1, None, 1.0, None, None, None, None, None, None, None),
    ]
    assert_same_rows(drift(spark, test=[[60, None]]), expected)
