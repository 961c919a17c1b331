"""Boundary tests for cohort selection and summary statistics."""

import numpy as np
import pytest

from tests.hospital import DAY, ICU_INTIME, HOUR, SECOND, Hospital
from tests.support import collect_by_stay, tuples
from wardcast.config import CohortRules, SplitRules, StudyConfig
from wardcast.operators.cohort import numbered_cohort
from wardcast.queries import cohort
from wardcast.sources.catalog import Catalog


def write_stays_with_lengths(output_dir, *lengths):
    hospital = Hospital()
    for stay_id, length in enumerate(lengths):
        hospital.stay(stay_id, length, los=5.0)
    return hospital.write(output_dir)


def test_stay_length_bounds_are_inclusive_and_ignore_daylight_saving(spark, tmp_path):
    data_dir = write_stays_with_lengths(
        tmp_path, DAY - SECOND, DAY, 60 * DAY + SECOND / 2, 60 * DAY + SECOND, None
    )
    assert {
        row.icustay_id: row.los_icu_days
        for row in cohort.icu_cohort(spark, data_dir).collect()
    } == {1: 1, 2: 60}


def test_durations_include_short_and_negative_stays_and_truncate_toward_zero(
    spark, tmp_path
):
    data_dir = write_stays_with_lengths(
        tmp_path, -HOUR - SECOND / 2, 0 * HOUR, HOUR, 61 * DAY, None
    )
    assert dict(tuples(cohort.stay_durations(spark, data_dir))) == {0: -1, 1: 0, 2: 1}


def test_los_class_upper_bound_is_inclusive(spark, tmp_path):
    data_dir = write_stays_with_lengths(
        tmp_path, 3 * DAY, 3 * DAY + SECOND, 7 * DAY, 7 * DAY + SECOND
    )
    weights = collect_by_stay(cohort.class_weights(spark, data_dir))
    assert list(weights["los_class"]) == ["short", "medium", "medium", "long"]
    assert weights["weight"] == pytest.approx([4 / 3, 2 / 3, 2 / 3, 4 / 3])


def test_histogram_bins_are_left_closed_and_last_bin_includes_maximum(spark, tmp_path):
    data_dir = write_stays_with_lengths(
        tmp_path, *[DAY + step * 7 * SECOND for step in range(61)]
    )
    bins = (
        cohort.los_histograms(spark, data_dir)
        .filter("histogram = 'days'")
        .orderBy("bin")
        .collect()
    )
    assert [row.n for row in bins] == [1] * 59 + [2]


def test_histogram_of_constant_values_has_unit_range(spark, tmp_path):
    histograms = (
        cohort.los_histograms(
            spark, write_stays_with_lengths(tmp_path, 2 * DAY, 2 * DAY)
        )
        .orderBy("bin")
        .collect()
    )
    for name, value in {"days": 2, "log_days": np.log(3), "hours": 48}.items():
        bins = [row for row in histograms if row.histogram == name]
        assert (bins[0].bin_lo, bins[-1].bin_hi) == pytest.approx(
            (value - 0.5, value + 0.5)
        )
        assert [(row.bin, row.n) for row in bins if row.n] == [(len(bins) // 2 + 1, 2)]


def test_age_uses_whole_days_at_hospital_admission(spark, tmp_path):
    hospital = Hospital()
    for stay_id, dob in enumerate(
        [
            ICU_INTIME - 1_462 * DAY + SECOND,
            ICU_INTIME - 109_575 * DAY,
            ICU_INTIME + 36 * HOUR,
            None,
        ]
    ):
        hospital.stay(
            stay_id, intime=ICU_INTIME + 400 * DAY, admittime=ICU_INTIME, dob=dob
        )
    demographics_df = cohort.cohort_demographics(spark, hospital.write(tmp_path))
    assert list(collect_by_stay(demographics_df)["age_years"]) == [
        4,
        300,
        -1 / 365.25,
        None,
    ]


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(2, [1, 3]), (0, [1, 3, 4]), (None, [1, 3, 4]), (9, [1, 3, 4])],
)
def test_limit_is_applied_after_cohort_filters(spark, tmp_path, limit, expected):
    icustays_df = Catalog(
        spark, write_stays_with_lengths(tmp_path, HOUR, DAY, None, DAY, DAY)
    )["icustays"]
    cohort_df = numbered_cohort(
        icustays_df.repartition(3), CohortRules(limit=limit)
    ).select("position", "icustay_id")
    assert sorted(tuples(cohort_df)) == list(enumerate(expected, start=1))


def test_approximate_quartiles_are_within_rank_error_bound(spark, large_dir):
    days = collect_by_stay(cohort.icu_cohort(spark, large_dir))["los_icu_days"]
    summary = cohort.approx_target_summary(spark, large_dir).first()
    expected = (len(days), days.mean(), days.std(ddof=1), days.min(), days.max())
    assert (
        summary.n,
        summary.mean,
        summary.std,
        summary.min,
        summary.max,
    ) == pytest.approx(expected)
    for quantile, estimate in {
        0.25: summary.q1,
        0.5: summary.median,
        0.75: summary.q3,
    }.items():
        assert (days < estimate).sum() <= (quantile + 0.001) * len(days) + 1
        assert (days > estimate).sum() <= (1.001 - quantile) * len(days) + 1


@pytest.mark.parametrize(
    ("kind", "setting"),
    [
        (CohortRules, {"limit": -1}),
        (SplitRules, {"test_share": 1}),
        (SplitRules, {"folds": 1}),
        (StudyConfig, {"window_hours": 0}),
    ],
)
def test_invalid_config_raises_value_error(kind, setting):
    with pytest.raises(ValueError):
        kind(**setting)
