"""Tests for event filtering and assignment of events to ICU stays."""

import pytest

from tests.hospital import (
    DAY,
    ICU_INTIME,
    HEART_RATE,
    HOUR,
    INF,
    NAN,
    NEW_HEART_RATE,
    SECOND,
    UNMAPPED,
    Hospital,
)
from tests.support import assert_same_rows, run_sql, tuples
from wardcast.config import CANDIDATE_WINDOWS
from wardcast.functions.literals import literal_table
from wardcast.operators.timeline import stay_timeline
from wardcast.queries import events, quality
from wardcast.sources.catalog import Catalog
from wardcast.sources.concepts import (
    EVENT_SOURCES,
    STANDARD_CONCEPTS,
    VITALS,
    ConceptMap,
)
from wardcast.sources.schemas import CONCEPT_COLUMNS


@pytest.fixture
def hospital():
    hospital = Hospital()
    hospital.stay(1)
    return hospital


def collect_clean_values(spark, hospital, data_dir):
    return sorted(
        row.valuenum
        for row in events.clean_window_vitals(spark, hospital.write(data_dir)).collect()
    )


def test_observation_window_is_half_open(spark, hospital, tmp_path):
    for value, offset in enumerate([-SECOND, 0 * SECOND, DAY - SECOND, DAY], start=60):
        hospital.vital(1, value, charttime=ICU_INTIME + offset)
    assert collect_clean_values(spark, hospital, tmp_path) == [61, 62]


def test_plausible_range_bounds_are_inclusive(spark, hospital, tmp_path):
    for value in (9.9, 10, 300, 300.1, None, NAN, INF):
        hospital.vital(1, value)
    assert collect_clean_values(spark, hospital, tmp_path) == [10, 300]


def test_drops_events_with_nonzero_error_flag(spark, hospital, tmp_path):
    for value, error in enumerate([None, 0, 1, 2, -1], start=60):
        hospital.vital(1, value, error=error)
    assert collect_clean_values(spark, hospital, tmp_path) == [60, 61]


def test_aggregates_item_codes_by_concept(spark, hospital, tmp_path):
    for code, value in {HEART_RATE: 80, NEW_HEART_RATE: 100, UNMAPPED: 90}.items():
        hospital.vital(1, value, code)
    aggregates = events.vital_window_aggregates(spark, hospital.write(tmp_path))
    assert_same_rows(
        tuples(aggregates), [(1, "heart_rate", 2, 90.0, 80.0, 100.0, 200**0.5)]
    )


def test_stddev_is_null_for_single_value_and_exactly_zero_for_constant_values(
    spark, hospital, tmp_path
):
    hospital.stay(2)
    for stay_id in (1, *[2] * 7):
        hospital.vital(stay_id, 70.1)
    aggregates = events.vital_window_aggregates(spark, hospital.write(tmp_path)).select(
        "n", "mean", "std"
    )
    assert sorted(tuples(aggregates)) == [(1, 70.1, None), (7, 70.1, 0.0)]


def test_lab_joins_to_every_matching_window_and_is_audited_once(
    spark, hospital, tmp_path
):
    hospital.stay(2, intime=ICU_INTIME + 30 * HOUR, hadm_id=1)
    hospital.stay(3, intime=ICU_INTIME + 30 * HOUR, hadm_id=1)
    hospital.lab(1, charttime=ICU_INTIME + 36 * HOUR, flag="abnormal")
    data_dir = hospital.write(tmp_path)
    assert sorted(
        row.icustay_id
        for row in events.lab_window_aggregates(spark, data_dir).collect()
    ) == [2, 3]
    joined_df = events.admission_interval_join(spark, data_dir).select(
        "icustay_id", "hours_since_entry"
    )
    assert sorted(tuples(joined_df)) == [(1, 36), (2, 6), (3, 6)]
    assert tuples(quality.event_cleaning_audit(spark, data_dir)) == [
        ("lab", "kept", 1, 1.0)
    ]


def test_lab_window_join_handles_pre_epoch_timestamps(spark, tmp_path):
    hospital = Hospital()
    intime = ICU_INTIME.replace(year=1960)
    hospital.stay(1, intime=intime)
    for hours in (-1, 0, 11.99, 12, 23.99, 24):
        hospital.lab(1, charttime=intime + hours * HOUR)
    assert events.lab_window_aggregates(spark, hospital.write(tmp_path)).first().n == 4


def test_single_stay_timeline_supports_unbounded_window(spark, hospital, tmp_path):
    hospital.stay(2)
    hospital.vital(2)
    for value, offset in ((999, 90 * DAY), (70, 6 * HOUR), (71, 6 * HOUR), (72, -HOUR)):
        hospital.vital(1, value, charttime=ICU_INTIME + offset)
    catalog = Catalog(spark, hospital.write(tmp_path))
    timeline = stay_timeline(
        catalog["chartevents"],
        catalog["icustays"],
        catalog.concepts(VITALS),
        None,
        icustay_id=1,
    )
    points = timeline.select("seq", "day_fraction", "value")
    assert sorted(tuples(points)) == [(1, 0.25, 70), (2, 0.25, 71), (3, 90, 999)]


def test_approximate_missingness_is_close_to_exact_counts(spark, large_dir):
    estimates = quality.approx_concept_missingness(spark, large_dir).collect()
    exact = {
        (hours, source.name, concept): n_stays
        for hours in CANDIDATE_WINDOWS
        for source in EVENT_SOURCES
        for concept, n_stays in run_sql(
            f"SELECT concept, count(*) FROM ({events.aggregates_sql(source, hours=hours)}) GROUP BY ALL",
            large_dir,
        )[1]
    }
    assert {row[:3]: row.n_measured for row in estimates} == pytest.approx(
        exact, rel=0.03
    )
    assert all(
        row.missing_fraction == 1 - row.n_measured / row.n_cohort >= 0
        for row in estimates
    )


@pytest.mark.parametrize("source", EVENT_SOURCES, ids=lambda source: source.name)
def test_missing_concept_table_falls_back_to_standard_concepts(
    spark, tiny_dir, tmp_path, source
):
    concept_map = Catalog(spark, tmp_path).concepts(source)
    assert concept_map.names == tuple(sorted(STANDARD_CONCEPTS[source]))
    assert_same_rows(
        tuples(concept_map.table),
        tuples(Catalog(spark, tiny_dir)[source.concepts_table]),
    )


@pytest.mark.parametrize(
    "rows", [[(1, "pulse", None, 9)], [(1, "pulse", 0, 9), (1, "pressure", 0, 9)]]
)
def test_rejects_invalid_concept_table(spark, rows):
    with pytest.raises(ValueError):
        ConceptMap.from_table(literal_table(spark, rows, CONCEPT_COLUMNS))


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="chartevents"):
        events.vital_window_aggregates(spark, str(tmp_path))
