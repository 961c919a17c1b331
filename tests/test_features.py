"""Tests for the feature matrix: stay selection, missing-value handling and data leakage."""

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import standardised
from tests.hospital import (
    BUN,
    DAY,
    ICU_INTIME,
    LACTATE,
    SBP,
    SPO2,
    Hospital,
    make_edge_case_hospital,
)
from tests.support import assert_same_rows, collect_by_stay, run_sql, tuples
from wardcast.config import FeatureRules, StudyConfig
from wardcast.functions.literals import literal_table
from wardcast.operators.features import assert_same_stays
from wardcast.operators.preprocess import fit_scaling, fit_scalings
from wardcast.plans.study import Study
from wardcast.queries import features
from wardcast.queries.quality import ALL_AGGREGATES_SQL


@pytest.fixture(scope="module")
def ten_stays(spark, tmp_path_factory):
    """Return a ten-stay feature matrix as {feature name: values}. An eleventh, lab-only stay is excluded."""
    hospital = Hospital()
    for stay_id, age_years in enumerate([88, 300, None, *[40] * 8]):
        demographics = {
            "gender": ["M", "m", None][stay_id % 3],
            "insurance": ["State", "state", None][stay_id % 3],
        }
        hospital.stay(
            stay_id,
            dob=age_years and ICU_INTIME - age_years * 365.25 * DAY,
            **demographics,
        )
    for stay_id in range(10):
        hospital.vital(stay_id)
    for add_event, code, n_stays in (
        (hospital.vital, SBP, 4),
        (hospital.vital, SPO2, 3),
        (hospital.lab, BUN, 2),
    ):
        for stay_id in range(n_stays):
            add_event(stay_id, 40, code)
    hospital.lab(0, 2, LACTATE)
    hospital.lab(10, 2, LACTATE)
    matrix = Study(spark, hospital.write(tmp_path_factory.mktemp("ten"))).matrix
    rows = matrix.rows.orderBy("icustay_id").collect()
    return {
        name: [row.features[index] for row in rows]
        for index, name in enumerate(matrix.layout.names)
    }


def test_excludes_stays_without_vitals(ten_stays):
    assert ten_stays["heart_rate_count"] == [1] * 10


def test_keeps_features_exactly_at_missingness_threshold(ten_stays):
    assert {"sbp_mean", "lab_bun_mean"} <= ten_stays.keys()
    assert not {"spo2_mean", "lab_lactate_mean", "heart_rate_std"} & ten_stays.keys()


def test_unmeasured_concept_has_null_statistics_and_zero_flag(ten_stays):
    assert ten_stays["sbp_count"] == [1] * 4 + [None] * 6
    assert ten_stays["lab_n_measurements_total"] == [2, 1] + [None] * 8
    assert ten_stays["lab_lactate_measured"] == [1] + [0] * 9


def test_age_is_capped_and_categories_are_case_sensitive(ten_stays):
    assert ten_stays["age_years"][:3] == [88, 90, None]
    assert ten_stays["is_male"][:3] == ten_stays["insurance_State"][:3] == [1, 0, 0]
    assert ten_stays["insurance_state"][:3] == [0, 1, 0]


def test_feature_groups_have_fixed_order(ten_stays):
    expected_order = [
        "heart_rate_mean",
        "sbp_mean",
        "heart_rate_min",
        "n_concepts_observed",
        "age_years",
        "lab_bun_mean",
    ]
    expected_order += ["heart_rate_measured", "lab_bun_measured"]
    assert [name for name in ten_stays if name in expected_order] == expected_order


def test_post_window_data_does_not_leak_into_features(spark, odd_study, tmp_path):
    hospital = make_edge_case_hospital()
    for stay in hospital.rows["icustays"]:
        stay |= {"los": 99.0, "last_careunit": "LATER"}
        if stay["intime"]:
            hospital.vital(stay["icustay_id"], 250, charttime=stay["intime"] + DAY)
            hospital.lab(stay["hadm_id"], 250, charttime=stay["intime"] + 3 * DAY)
            if (
                stay["outtime"]
                and 2 * DAY < stay["outtime"] - stay["intime"] < 30 * DAY
            ):
                stay["outtime"] += 9 * DAY
    matrix = Study(spark, hospital.write(tmp_path)).matrix
    assert matrix.layout == odd_study.matrix.layout
    np.testing.assert_array_equal(
        collect_by_stay(matrix.rows)["features"],
        collect_by_stay(odd_study.matrix.rows)["features"],
    )


def test_disabling_flags_and_labs_preserves_stays(spark, odd_dir, odd_study):
    reduced = Study(
        spark,
        odd_dir,
        StudyConfig(include_labs=False, features=FeatureRules(measured_flags=False)),
    ).matrix
    assert reduced.layout.features == tuple(
        f for f in odd_study.matrix.layout.features if not f.is_lab and not f.is_flag
    )
    assert list(collect_by_stay(reduced.rows)["icustay_id"]) == list(
        collect_by_stay(odd_study.matrix.rows)["icustay_id"]
    )


def test_rejects_matrices_with_mismatched_stays(odd_study):
    odd_study.require_fair_control()
    stays_df = odd_study.matrix.rows
    for mismatched_df in (stays_df.offset(1), stays_df.union(stays_df.limit(1))):
        with pytest.raises(ValueError, match="^1 stays"):
            assert_same_stays(stays_df, mismatched_df)


def test_pivots_match_long_format_aggregates(spark, odd_dir):
    aggregates = run_sql(ALL_AGGREGATES_SQL, odd_dir)[1]
    expected = [
        (stay_id, f"{prefix}{concept}_{suffix}", value)
        for _, prefix, stay_id, concept, *values in aggregates
        for suffix, value in zip(("count", "mean", "min", "max", "std"), values)
        if value is not None
    ]

    def unpivot(wide_df):
        return [
            (row[0], name, value)
            for row in tuples(wide_df)
            for name, value in zip(wide_df.columns[1:], row[1:])
        ]

    assert_same_rows(
        [
            cell
            for cell in unpivot(features.pivot_aggregates(spark, odd_dir))
            if None not in cell
        ],
        expected,
    )
    expected_flags = {
        (stay_id, f"{prefix}{concept}_measured", 1)
        for _, prefix, stay_id, concept, *_ in aggregates
    }
    assert {
        cell
        for cell in unpivot(features.measured_indicators(spark, odd_dir))
        if cell[2] != 0
    } == expected_flags


def test_scaling_uses_exact_median_and_population_stddev(spark):
    columns = [[1, 2, 3, 10, None], [1, 3, 1, 3, None], [7, 7, None, 7, 7], [None] * 5]
    df = literal_table(
        spark, enumerate(zip(*columns)), "icustay_id long, features array<float>"
    )
    scaling = fit_scaling(df)
    assert (scaling.usable(range(4)), scaling.varying(range(4))) == ((0, 1, 2), (0, 1))
    result = collect_by_stay(
        df.withColumns(
            {
                "filled": scaling.filled(range(3)),
                "scaled": scaling.standardised(range(3)),
            }
        )
    )
    assert list(result["filled"][-1]) == [2.5, 2, 7]
    np.testing.assert_allclose(
        result["scaled"], standardised(result["features"]), atol=1e-12
    )


@pytest.mark.parametrize("n_stays", [1, 2, 600, 601])
def test_fold_scaling_uses_exact_training_fold_statistics_across_distributions(
    spark, n_stays
):
    rng = np.random.default_rng(2)
    folds = np.arange(n_stays) % 3
    columns = [
        rng.normal(size=n_stays),
        7.4 + rng.random(n_stays) * 1e-5,
        rng.choice([0.0, -0.0, 1.0], n_stays),
        np.where(np.arange(n_stays) % 2, 100, -3) + rng.random(n_stays),
        100.0**folds + rng.random(n_stays),
        rng.choice([-1, 1], n_stays) * 10 ** rng.uniform(-44, 38, n_stays),
        np.where(rng.random(n_stays) < 0.7, np.nan, rng.exponential(size=n_stays)),
        np.where(folds == 0, 5.0, np.nan),
    ]
    values = np.array(columns, np.float32).astype(float).T
    table = pa.table(
        {
            "fold": folds,
            "features": pa.array(
                values.tolist(), pa.list_(pa.float32()), from_pandas=True
            ),
        }
    )
    for held_out, scaling in fit_scalings(
        spark.createDataFrame(table).repartition(3), folds=3
    ).items():
        train_values = values[folds != held_out]
        assert scaling.n_rows == len(train_values)
        assert list(scaling.scales) == list(
            np.flatnonzero(~np.isnan(train_values).all(axis=0))
        )
        for index, scale in scaling.scales.items():
            assert scale.median == np.nanmedian(train_values[:, index])
            imputed = np.nan_to_num(train_values[:, index], nan=scale.median)
            assert (scale.mean, scale.deviation) == pytest.approx(
                (imputed.mean(), imputed.std()), rel=1e-9
            )


def test_model_scaling_is_fitted_on_train_split_only(spark, odd_dir, odd_study):
    stays = collect_by_stay(odd_study.examples)
    expected = standardised(stays["features"], stays["split"] == "train")
    scaled_df = features.train_fitted_scaling(spark, odd_dir).select(
        "icustay_id", "split", "feature", "scaled_value"
    )
    assert_same_rows(
        tuples(scaled_df),
        [
            (stay_id, split, name, value)
            for stay_id, split, values in zip(
                stays["icustay_id"].tolist(), stays["split"].tolist(), expected.tolist()
            )
            for name, value in zip(odd_study.matrix.layout.names, values, strict=True)
        ],
    )


def test_approximate_medians_are_within_rank_error_bound(spark, odd_dir, odd_study):
    columns = dict(
        zip(
            odd_study.matrix.layout.names,
            collect_by_stay(odd_study.matrix.rows)["features"].T,
        )
    )
    estimates = features.approx_feature_medians(spark, odd_dir).collect()
    assert sorted(row.feature for row in estimates) == sorted(columns)
    for row in estimates:
        is_missing = np.isnan(columns[row.feature])
        values = columns[row.feature][~is_missing]
        assert (row.n, row.n_missing, row.min, row.max) == (
            len(values),
            is_missing.sum(),
            values.min(),
            values.max(),
        )
        assert (
            max((values < row.median).sum(), (values > row.median).sum())
            <= 0.501 * row.n + 1
        )
