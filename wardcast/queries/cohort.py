"""Queries for cohort selection and length-of-stay statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.config import CohortRules
from wardcast.functions.lengths import class_code, los_class
from wardcast.operators import cohort, describe
from wardcast.operators.preprocess import with_class_weights
from wardcast.queries.common import standard_extracts
from wardcast.sources.catalog import Catalog

DEVELOPMENT_STAYS = 500

TIMED_STAYS_SQL = (
    "SELECT *, date_sub('second', intime, outtime) AS seconds FROM icustays"
)
LENGTH_CLASS_SQL = "CASE WHEN los_icu_days <= 3 THEN 'short' WHEN los_icu_days <= 7 THEN 'medium' ELSE 'long' END"
CLASSES_SQL = "SELECT * FROM (VALUES ('short', 0), ('medium', 1), ('long', 2)) AS classes(los_class, class_code)"

ICU_COHORT_SQL = f"""
SELECT icustay_id, subject_id, hadm_id, intime, seconds / 86400 AS los_icu_days
FROM ({TIMED_STAYS_SQL}) WHERE seconds BETWEEN 86400 AND 60 * 86400
"""


def icu_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays lasting 24 hours to 60 days, with length of stay in days as the target."""
    return standard_extracts(spark, data_dir).cohort()


COHORT_LIMIT_SQL = f"""
SELECT icustay_id, row_number() OVER (ORDER BY icustay_id) AS position, subject_id, hadm_id, intime, los_icu_days
FROM ({ICU_COHORT_SQL}) ORDER BY icustay_id LIMIT {DEVELOPMENT_STAYS}
"""


def cohort_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 cohort stays with the lowest IDs, as a deterministic subset for development runs."""
    return cohort.numbered_cohort(
        Catalog(spark, data_dir)["icustays"], CohortRules(limit=DEVELOPMENT_STAYS)
    )


COHORT_DEMOGRAPHICS_SQL = f"""
SELECT s.icustay_id, s.subject_id, s.hadm_id, gender, admission_type, admission_location, insurance, ethnicity,
       first_careunit, (date_sub('second', dob, admittime) // 86400) / 365.25::DOUBLE AS age_years
FROM icustays s JOIN admissions a ON a.hadm_id = s.hadm_id JOIN patients p ON p.subject_id = s.subject_id
WHERE s.icustay_id IN (SELECT icustay_id FROM ({ICU_COHORT_SQL}))
"""


def cohort_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demographics and age at admission for each cohort stay with matching admission and patient records."""
    return standard_extracts(spark, data_dir).demographics()


STAY_DURATIONS_SQL = f"""
SELECT icustay_id, seconds / 3600 AS los_hours FROM ({TIMED_STAYS_SQL}) WHERE seconds <= 60 * 86400
"""


def stay_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration in hours of every completed stay of at most 60 days, including short stays."""
    return cohort.stay_durations(Catalog(spark, data_dir)["icustays"])


WINDOW_EXCLUSION_SQL = f"""
WITH durations AS ({STAY_DURATIONS_SQL})
SELECT *, 100 * n_excluded / nullif(n_stays, 0) AS pct_excluded FROM (
    SELECT window_hours, (SELECT count(*) FROM durations) AS n_stays,
           (SELECT count(*) FROM durations WHERE los_hours < window_hours) AS n_excluded
    FROM (VALUES (6), (24), (48), (72)) AS windows(window_hours))
"""


def window_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of stays shorter than each candidate observation window."""
    return describe.window_exclusion(stay_durations(spark, data_dir))


LOS_HISTOGRAMS_SQL = f"""
WITH ended AS (SELECT seconds::DOUBLE AS seconds FROM ({TIMED_STAYS_SQL}) WHERE seconds <= 60 * 86400),
series AS (
    SELECT 'days' AS histogram, 60 AS bins, 86400 AS unit, seconds AS x FROM ended WHERE seconds >= 86400
    UNION ALL SELECT 'log_days', 60, 1, ln(1 + seconds / 86400) FROM ended WHERE seconds >= 86400
    UNION ALL SELECT 'hours', 70, 3600, least(greatest(seconds, 0), 168 * 3600) FROM ended),
spans AS (
    SELECT histogram, bins, unit, min(x) - if(min(x) = max(x), unit / 2, 0) AS lo,
           max(x) + if(min(x) = max(x), unit / 2, 0) AS hi
    FROM series GROUP BY histogram, bins, unit),
edges AS (SELECT *, unnest(range(1, bins + 1)) AS bin FROM spans)
SELECT histogram, bin::INTEGER AS bin, (lo + (hi - lo) * (bin - 1) / bins) / unit AS bin_lo,
       (lo + (hi - lo) * bin / bins) / unit AS bin_hi,
       (SELECT count(*) FROM series s WHERE s.histogram = e.histogram AND (x - lo) * e.bins >= (hi - lo) * (bin - 1)
            AND ((x - lo) * e.bins < (hi - lo) * bin OR bin = e.bins)) AS n
FROM edges e
"""


def los_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of length of stay in days, log days and hours clipped to one week."""
    return describe.length_histograms(
        icu_cohort(spark, data_dir), stay_durations(spark, data_dir)
    )


TARGET_SUMMARY_SQL = f"""
SELECT count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM (SELECT los_icu_days AS x FROM ({ICU_COHORT_SQL}))
"""


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the cohort's length of stay."""
    return describe.summarise(icu_cohort(spark, data_dir), "los_icu_days")


def approx_target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``target_summary`` in a single pass, using approximate quartiles."""
    return describe.summarise(icu_cohort(spark, data_dir), "los_icu_days", exact=False)


CLASS_BALANCE_SQL = f"""
SELECT los_class, class_code, count(icustay_id) AS n, n / nullif(sum(n) OVER (), 0) AS share
FROM ({CLASSES_SQL}) LEFT JOIN (SELECT *, {LENGTH_CLASS_SQL} AS los_class FROM ({ICU_COHORT_SQL})) USING (los_class)
GROUP BY los_class, class_code
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of short, medium and long stays in the cohort."""
    return describe.class_balance(icu_cohort(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
SELECT icustay_id, los_class,
       count(*) OVER () / (count(DISTINCT los_class) OVER () * count(*) OVER (PARTITION BY los_class)) AS weight
FROM (SELECT icustay_id, {LENGTH_CLASS_SQL} AS los_class FROM ({ICU_COHORT_SQL}))
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each cohort stay so that all length-of-stay classes have the same total weight."""
    weighted = with_class_weights(
        icu_cohort(spark, data_dir), class_code("los_icu_days")
    )
    return weighted.select(
        "icustay_id", los_class("los_icu_days").alias("los_class"), "weight"
    )
