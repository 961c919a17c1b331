"""Tests for study preparation with different class thresholds, statistics and cache settings."""

import pytest
from wardcast.config import FeatureRules, StudyConfig
from wardcast.plans.study import Study
from wardcast.queries.features import FEATURE_MATRIX_SQL

# Per run: short and medium class upper bounds, excluded statistics, and whether extracts are computed or reused.
RUNS = [
    (3, 7, "nothing", "computed"),
    (2, 5, "min|std|count", "reused"),
    (5, 10, "mean|max", "computed"),
]
FEATURE_STATS_SQL = f"WITH cells AS MATERIALIZED ({FEATURE_MATRIX_SQL})" + " UNION ALL ".join(
    f"""
    SELECT {run} AS run, feature,
           CASE WHEN los_icu_days <= {short_max} THEN 'short' WHEN los_icu_days <= {medium_max} THEN 'medium' ELSE 'long' END
           AS los_class, count(*) AS n_stays, count(value) AS n_present, avg(value) AS mean, '{cache_status}' AS extracts
    FROM cells WHERE NOT regexp_matches(feature, '_({excluded_stats})$')
                  OR regexp_matches(feature, '^(admission_type|first_careunit|insurance)_')
    GROUP BY 2, 3
    """
    for run, (short_max, medium_max, excluded_stats, cache_status) in enumerate(
        RUNS, start=1
    )
)


def test_std_only_config_keeps_flags_for_single_measurement_concepts(
    spark, odd_dir, odd_study
):
    std_only_study = Study(
        spark, odd_dir, StudyConfig(features=FeatureRules(statistics=("std",)))
    )
    flags, expected_flags = (
        [f.name for f in study.matrix.layout.features if f.is_flag]
        for study in (std_only_study, odd_study)
    )
    assert flags == expected_flags
