"""Queries that build, profile, impute and scale the feature matrix."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardcast.config import StudyConfig
from wardcast.operators import features, layout
from wardcast.operators.preprocess import fit_scaling
from wardcast.operators.splits import is_train
from wardcast.plans.features import class_distributions, sketched_medians, write_matrix
from wardcast.plans.study import Study
from wardcast.queries.cohort import COHORT_DEMOGRAPHICS_SQL, LENGTH_CLASS_SQL
from wardcast.queries.common import scratch_reports, standard_extracts
from wardcast.queries.quality import ALL_AGGREGATES_SQL, MATRIX_STAYS_SQL
from wardcast.sources.concepts import EventSource

ENCODE_DEMOGRAPHICS_SQL = f"""
WITH described AS (
    SELECT *, ['admission_type_' || admission_type, 'first_careunit_' || first_careunit, 'insurance_' || insurance]
        AS own
    FROM ({COHORT_DEMOGRAPHICS_SQL})),
levels AS (SELECT list_distinct(flatten(list(own))) AS seen FROM described)
SELECT icustay_id, 'age_years' AS feature, if(age_years > 90, 90, age_years) AS value FROM described
UNION ALL SELECT icustay_id, 'is_male', if(gender = 'M', 1, 0) FROM described
UNION ALL SELECT icustay_id, level, if(list_contains(own, level), 1, 0)
    FROM (SELECT *, unnest((SELECT seen FROM levels)) AS level FROM described)
"""


def encode_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode demographics as age capped at 90, a binary sex flag and one-hot indicators for observed categories."""
    return features.encode_demographics(
        standard_extracts(spark, data_dir).demographics()
    )


def pivot_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot first-day aggregates to one row per stay, with five columns per configured concept."""
    return _pivot_features(spark, data_dir, layout.statistic_features)


def measured_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 measured indicator per concept for each stay with a first-day measurement."""
    return _pivot_features(spark, data_dir, layout.flag_features)


INTENSITY_FEATURES_SQL = f"""
SELECT icustay_id, (sum(n) FILTER (source = 'vital'))::BIGINT AS n_measurements_total,
       nullif(count(*) FILTER (source = 'vital'), 0) AS n_concepts_observed,
       (sum(n) FILTER (source = 'lab'))::BIGINT AS lab_n_measurements_total,
       nullif(count(*) FILTER (source = 'lab'), 0) AS lab_n_concepts_observed
FROM ({ALL_AGGREGATES_SQL}) GROUP BY icustay_id
"""


def intensity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-day vital and lab measurements and distinct concepts for each stay with measurements."""
    return _pivot_features(
        spark, data_dir, lambda source, concepts: layout.intensity_features(source)
    )


def _pivot_features(
    spark: SparkSession,
    data_dir: str,
    selector: Callable[[EventSource, Sequence[str]], list[layout.Feature]],
) -> DataFrame:
    extracts = standard_extracts(spark, data_dir)
    selected = [
        feature
        for s in extracts.sources
        for feature in selector(s, extracts.catalog.concepts(s).names)
    ]
    return features.pivot_measurements(extracts.labelled_aggregates(), selected)


CANDIDATE_CELLS_SQL = f"""
WITH seen AS MATERIALIZED ({ALL_AGGREGATES_SQL}),
stays AS MATERIALIZED ({MATRIX_STAYS_SQL}),
grid AS MATERIALIZED (
    SELECT * FROM (
        SELECT icustay_id, unnest(
            (SELECT list(DISTINCT {{source: source, prefix: prefix, concept: concept}}) FROM seen), recursive := true)
        FROM stays)
    LEFT JOIN seen USING (icustay_id, source, prefix, concept)),
cells AS (
    SELECT icustay_id, source || '_statistic' AS category,
           prefix || concept || unnest(['_mean', '_min', '_max', '_std', '_count']) AS feature,
           unnest([mean, min, max, std, n]) AS value FROM grid
    UNION ALL SELECT icustay_id, source || '_missingness', prefix || concept || '_measured', if(n > 0, 1, 0) FROM grid
    UNION ALL SELECT icustay_id, source || '_intensity', prefix || 'n_measurements_total', sum(n) FROM grid GROUP BY ALL
    UNION ALL SELECT icustay_id, source || '_intensity', prefix || 'n_concepts_observed', nullif(count(n), 0)
        FROM grid GROUP BY ALL
    UNION ALL SELECT icustay_id, 'demographic', feature, value FROM ({ENCODE_DEMOGRAPHICS_SQL}))
SELECT icustay_id, feature, value::FLOAT AS value, subject_id, los_icu_days, {LENGTH_CLASS_SQL} AS los_class, category,
       10 * count_if(value IS NULL) OVER own <= if(category LIKE 'lab%', 8, 6) * count(*) OVER own AS kept
FROM cells JOIN stays USING (icustay_id) WINDOW own AS (PARTITION BY feature)
"""

FEATURE_MATRIX_SQL = (
    f"SELECT * EXCLUDE (category, kept) FROM ({CANDIDATE_CELLS_SQL}) WHERE kept"
)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide feature matrix and its feature list, and return one row per stay and feature."""
    return _long_format_matrix(Study(spark, data_dir))


FEATURE_MATRIX_NO_LABS_SQL = f"{FEATURE_MATRIX_SQL} AND category NOT LIKE 'lab%'"


def feature_matrix_no_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix for the same stays without lab features, as an ablation baseline. No lab rows are read."""
    return _long_format_matrix(Study(spark, data_dir, StudyConfig(include_labs=False)))


def _long_format_matrix(study: Study) -> DataFrame:
    write_matrix(study.matrix, scratch_reports(study.spark, "matrix"))
    return study.matrix.long().select(
        "icustay_id", "feature", "value", "subject_id", "los_icu_days", "los_class"
    )


FEATURE_PROFILE_SQL = f"""
SELECT feature, category, count(*) - count(value) AS n_missing, n_missing / count(*) AS missing_fraction, kept
FROM ({CANDIDATE_CELLS_SQL}) GROUP BY feature, category, kept
"""


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate feature's category, missing fraction and whether it is retained in the matrix."""
    return _profile(spark, data_dir).to_table(spark)


FEATURE_CATEGORY_COUNTS_SQL = f"""
SELECT matrix, category, count(*) AS n_features, n_features / sum(n_features) OVER (PARTITION BY matrix) AS share
FROM (SELECT *, unnest(['with_labs', 'no_labs']) AS matrix FROM ({FEATURE_PROFILE_SQL}))
WHERE kept AND (matrix = 'with_labs' OR category NOT LIKE 'lab%') GROUP BY matrix, category
"""


def feature_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count features per category in the matrices with and without labs."""
    return features.category_counts(spark, _profile(spark, data_dir).layout)


def _profile(spark: SparkSession, data_dir: str) -> features.FeatureProfile:
    return features.profile_features(standard_extracts(spark, data_dir).candidates())


CLASS_BOX_STATS_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT feature, los_class, value::DOUBLE AS x FROM ({FEATURE_MATRIX_SQL})
    WHERE value IS NOT NULL AND regexp_matches(feature, '^age_years$|_(mean|min|max|std)$')),
boxes AS (
    SELECT feature, los_class, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM cells GROUP BY ALL)
SELECT feature, los_class, count(*) AS n, least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_lo,
       q1, median, q3, greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_hi
FROM cells JOIN boxes USING (feature, los_class) GROUP BY feature, los_class, q1, median, q3
"""


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for each continuous feature by length-of-stay class."""
    return class_distributions(Study(spark, data_dir).matrix)


MEDIAN_IMPUTE_SQL = f"""
SELECT icustay_id, feature, coalesce(x, median(x) OVER (PARTITION BY feature)) AS value, x IS NULL AS imputed
FROM (SELECT icustay_id, feature, value::DOUBLE AS x FROM ({FEATURE_MATRIX_SQL}))
"""


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the full matrix with each feature's exact median."""
    matrix = Study(spark, data_dir).matrix
    arrays = {
        "value": fit_scaling(matrix.rows).filled(matrix.layout.positions()),
        "raw": col("features"),
    }
    long_df = features.to_long_format(matrix.rows, matrix.layout, arrays)
    return long_df.select(
        "icustay_id", "feature", "value", col("raw").isNull().alias("imputed")
    )


STANDARDIZE_SQL = f"""
SELECT icustay_id, feature,
       if(min(x) OVER own = max(x) OVER own, 0, (x - avg(x) OVER own) / stddev_pop(x) OVER own) AS value
FROM (SELECT icustay_id, feature, value AS x FROM ({MEDIAN_IMPUTE_SQL})) WINDOW own AS (PARTITION BY feature)
"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute the full matrix and scale it to zero mean and unit variance for PCA and clustering."""
    matrix = Study(spark, data_dir).matrix
    arrays = {"value": fit_scaling(matrix.rows).standardised(matrix.layout.positions())}
    return features.to_long_format(matrix.rows, matrix.layout, arrays).select(
        "icustay_id", "feature", "value"
    )


def train_fitted_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale all stays using statistics fitted on the training set only."""
    study = Study(spark, data_dir)
    stays = study.divide(study.matrix.rows)
    positions = study.positions()
    scaler = fit_scaling(stays.filter(is_train()))
    arrays = {
        "raw_value": col("features"),
        "filled_value": scaler.filled(positions),
        "scaled_value": scaler.standardised(positions),
    }
    long_df = features.to_long_format(stays, study.matrix.layout, arrays)
    return long_df.select(
        "icustay_id",
        "feature",
        "subject_id",
        "raw_value",
        "split",
        "filled_value",
        "scaled_value",
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's approximate median with its exact counts, minimum and maximum."""
    return sketched_medians(Study(spark, data_dir).matrix)
