"""Tests that every query expressible in SQL matches its reference SQL on sample, edge-case and empty datasets."""

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from wardcast.queries import cohort, events, features, forecasts, live, quality, splits

REFERENCE_SQL = {
    cohort.icu_cohort: cohort.ICU_COHORT_SQL,
    cohort.cohort_limit: cohort.COHORT_LIMIT_SQL,
    cohort.cohort_demographics: cohort.COHORT_DEMOGRAPHICS_SQL,
    cohort.stay_durations: cohort.STAY_DURATIONS_SQL,
    cohort.window_exclusion: cohort.WINDOW_EXCLUSION_SQL,
    cohort.los_histograms: cohort.LOS_HISTOGRAMS_SQL,
    cohort.target_summary: cohort.TARGET_SUMMARY_SQL,
    cohort.class_balance: cohort.CLASS_BALANCE_SQL,
    cohort.class_weights: cohort.CLASS_WEIGHTS_SQL,
    events.vital_window_aggregates: events.VITAL_WINDOW_AGGREGATES_SQL,
    events.lab_window_aggregates: events.LAB_WINDOW_AGGREGATES_SQL,
    events.harmonize_codes: events.HARMONIZED_EVENTS_SQL,
    events.clean_window_vitals: events.CLEAN_WINDOW_VITALS_SQL,
    events.admission_interval_join: events.ADMISSION_INTERVAL_JOIN_SQL,
    events.window_sweep_aggregates: events.WINDOW_SWEEP_AGGREGATES_SQL,
    events.stay_timeline: events.STAY_TIMELINE_SQL,
    events.population_band: events.POPULATION_BAND_SQL,
    events.patient_history: events.PATIENT_HISTORY_SQL,
    events.load_cohort: events.LOAD_COHORT_SQL,
    events.cached_extracts: events.CACHED_EXTRACTS_SQL,
    quality.event_cleaning_audit: quality.EVENT_CLEANING_AUDIT_SQL,
    quality.concept_code_audit: quality.CONCEPT_CODE_AUDIT_SQL,
    quality.source_system_coverage: quality.SOURCE_SYSTEM_COVERAGE_SQL,
    quality.cohort_attrition: quality.COHORT_ATTRITION_SQL,
    quality.concept_missingness: quality.CONCEPT_MISSINGNESS_SQL,
    quality.informative_missingness: quality.INFORMATIVE_MISSINGNESS_SQL,
    features.encode_demographics: features.ENCODE_DEMOGRAPHICS_SQL,
    features.intensity_features: features.INTENSITY_FEATURES_SQL,
    features.feature_matrix: features.FEATURE_MATRIX_SQL,
    features.feature_matrix_no_labs: features.FEATURE_MATRIX_NO_LABS_SQL,
    features.feature_profile: features.FEATURE_PROFILE_SQL,
    features.feature_category_counts: features.FEATURE_CATEGORY_COUNTS_SQL,
    features.class_box_stats: features.CLASS_BOX_STATS_SQL,
    features.median_impute: features.MEDIAN_IMPUTE_SQL,
    features.standardize: features.STANDARDIZE_SQL,
    splits.group_leakage: splits.GROUP_LEAKAGE_SQL,
    forecasts.residuals: forecasts.RESIDUALS_SQL,
    forecasts.regression_metrics: forecasts.REGRESSION_METRICS_SQL,
    forecasts.error_by_band: forecasts.ERROR_BY_BAND_SQL,
    forecasts.confusion_matrix: forecasts.CONFUSION_MATRIX_SQL,
    forecasts.class_report: forecasts.CLASS_REPORT_SQL,
    forecasts.classification_metrics: forecasts.CLASSIFICATION_METRICS_SQL,
    forecasts.auroc_ovr: forecasts.AUROC_OVR_SQL,
    live.stream_vital_aggregates: events.VITAL_WINDOW_AGGREGATES_SQL,
    live.stream_lab_aggregates: events.LAB_WINDOW_AGGREGATES_SQL,
    live.stream_intensity_features: live.MONITORING_INTENSITY_SQL,
}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    plan = get_physical_plan(result)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    assert_matches_sql(result, REFERENCE_SQL[query], data_dir)
