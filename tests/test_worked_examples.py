"""Tests of descriptive queries against hand-computed results for eight synthetic stays."""

import pytest

from tests.hospital import (
    BUN,
    DAY,
    HEART_RATE,
    HOUR,
    NAN,
    NEW_HEART_RATE,
    SBP,
    Hospital,
)
from tests.support import assert_same_rows, tuples
from wardcast.queries import cohort, features, forecasts, quality, splits


@pytest.fixture(scope="module")
def ward(spark, tmp_path_factory):
    """Write a dataset of eight stays, of which stays 1 to 5 form the cohort.

    Stay 4 has no patient row and stay 5 has no valid vital signs, so the feature matrix contains stays 1 to 3.
    """
    hospital = Hospital()
    durations = {
        1: DAY,
        2: 2 * DAY,
        3: 9 * DAY,
        4: 4 * DAY,
        5: 10 * DAY,
        6: 6 * HOUR,
        7: 61 * DAY,
        8: None,
    }
    source_systems = {1: "legacy", 2: "current", 3: "current", 4: "both"}
    for stay, duration in durations.items():
        overrides = {
            "dbsource": source_systems.get(stay),
            "insurance": "plan_max" if stay == 3 else None,
        }
        hospital.stay(stay, duration, subject_id=max(stay, 2), **overrides)
    hospital.rows["patients"] = [
        row for row in hospital.rows["patients"] if row["subject_id"] != 4
    ]
    for stay, value, code in [
        (1, 60, HEART_RATE),
        (1, 80, HEART_RATE),
        (2, 90, NEW_HEART_RATE),
        (3, 120, HEART_RATE),
    ]:
        hospital.vital(stay, value, code, subject_id=max(stay, 2))
    hospital.vital(4, 110, SBP, subject_id=4)
    hospital.vital(5, 9_000, subject_id=5)
    hospital.vital(6, NAN, subject_id=6)
    hospital.lab(3, 30, subject_id=3)
    hospital.add("d_items", itemid=HEART_RATE, label="Pulse")
    for stay, pred in [
        (1, "short"),
        (2, "long"),
        (3, "long"),
        (4, "short"),
        (5, "long"),
        (5, "Long"),
        (6, "short"),
    ]:
        hospital.add(
            "stay_forecasts",
            forecast_id=stay,
            icustay_id=stay,
            forecaster="ward",
            predicted_class=pred,
        )
    return hospital.write(tmp_path_factory.mktemp("ward"))


WORKED_EXAMPLES = {
    cohort.window_exclusion: (
        "true",
        [(6, 6, 0, 0.0), (24, 6, 1, 100 / 6), (48, 6, 2, 100 / 3), (72, 6, 3, 50.0)],
    ),
    quality.concept_code_audit: (
        "n_events > 0",
        [
            ("vital", HEART_RATE, "heart_rate", True, "Pulse", 5, 4, 3),
            ("vital", NEW_HEART_RATE, "heart_rate", False, None, 1, 1, 1),
            ("vital", SBP, "sbp", False, None, 1, 1, 1),
            ("lab", BUN, "bun", False, None, 1, 1, 1),
        ],
    ),
    quality.source_system_coverage: (
        "concept = 'heart_rate' OR n_measured > 0",
        [
            ("legacy", "heart_rate", 1, 1, 1.0, 70.0),
            ("current", "heart_rate", 2, 2, 1.0, 105.0),
            ("both", "heart_rate", 1, 0, 0.0, None),
            (None, "heart_rate", 1, 0, 0.0, None),
            ("both", "sbp", 1, 1, 1.0, 110.0),
        ],
    ),
    quality.cohort_attrition: (
        "true",
        [
            (1, "all_stays", 8, 7, 0),
            (2, "ended", 7, 6, 1),
            (3, "at_least_24h", 6, 5, 1),
            (4, "at_most_60d", 5, 4, 1),
            (5, "has_demographics", 4, 3, 1),
            (6, "has_vitals", 3, 2, 1),
        ],
    ),
    quality.concept_missingness: (
        "true",
        [
            ("lab", "lab_bun", 1, 0.8, 1, True),
            ("vital", "sbp", 1, 0.8, 2, True),
            ("vital", "heart_rate", 3, 0.4, 3, True),
        ],
    ),
    quality.informative_missingness: (
        "true",
        [
            ("vital", "heart_rate", 1, 3, 4.0, 1 / 3),
            ("vital", "heart_rate", 0, 2, 7.0, 0.5),
            ("vital", "sbp", 1, 1, 4.0, 0.0),
            ("vital", "sbp", 0, 4, 5.5, 0.5),
            ("lab", "bun", 1, 1, 9.0, 1.0),
            ("lab", "bun", 0, 4, 4.25, 0.25),
        ],
    ),
    # Retained features: four heart-rate statistics, two totals and two flags; sex and one insurance category;
    # four BUN statistics, two totals and one flag. Standard deviations, age and blood pressure are dropped
    # because of high missingness.
    features.feature_category_counts: (
        "matrix = 'with_labs' OR category = 'demographic'",
        [
            ("with_labs", "vital_statistic", 4, 4 / 17),
            ("with_labs", "vital_intensity", 2, 2 / 17),
            ("with_labs", "vital_missingness", 2, 2 / 17),
            ("with_labs", "demographic", 2, 2 / 17),
            ("with_labs", "lab_statistic", 4, 4 / 17),
            ("with_labs", "lab_intensity", 2, 2 / 17),
            ("with_labs", "lab_missingness", 1, 1 / 17),
            ("no_labs", "demographic", 2, 0.2),
        ],
    ),
    features.class_box_stats: (
        "feature IN ('heart_rate_mean', 'heart_rate_count', 'insurance_plan_max')",
        [
            ("heart_rate_mean", "short", 2, 70.0, 75.0, 80.0, 85.0, 90.0),
            ("heart_rate_mean", "long", 1, *[120.0] * 5),
            ("insurance_plan_max", "short", 2, *[0.0] * 5),
            ("insurance_plan_max", "long", 1, *[1.0] * 5),
        ],
    ),
    splits.group_leakage: (
        "true",
        [
            ("both", "current", 1, 2, 0, False),
            ("both", "legacy", 1, 1, 0, False),
            ("current", "legacy", 2, 1, 1, True),
        ],
    ),
    forecasts.class_report: (
        "true",
        [
            ("ward", "short", 0.5, 0.5, 0.5, 2),
            ("ward", "medium", 0.0, 0.0, 0.0, 1),
            ("ward", "long", 2 / 3, 1.0, 0.8, 2),
            ("ward", "macro", 7 / 18, 0.5, 1.3 / 3, 5),
            ("ward", "weighted", 7 / 15, 0.6, 0.52, 5),
        ],
    ),
}


@pytest.mark.parametrize("query", WORKED_EXAMPLES, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(spark, ward, query):
    predicate, expected = WORKED_EXAMPLES[query]
    assert_same_rows(
        tuples(query(spark, ward).filter(predicate).drop("lo", "hi")), expected
    )
