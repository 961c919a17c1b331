"""Queries that split and sample the stays in the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wardcast.operators import splits
from wardcast.plans.study import Study
from wardcast.queries.cohort import ICU_COHORT_SQL
from wardcast.queries.common import standard_extracts

SAMPLE_STAYS = 3_000


def grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded train/test split that holds out all stays of 20% of the patients."""
    study = Study(spark, data_dir)
    return study.divide(study.stays()).drop("los_icu_days")


def grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split with training stays assigned to five near-equal folds, grouped by patient."""
    study = Study(spark, data_dir)
    return study.divide(study.stays(), folds=True).drop("los_icu_days")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays and patients in the training and test sets."""
    return splits.split_summary(grouped_split(spark, data_dir))


GROUP_LEAKAGE_SQL = f"""
WITH sides AS (
    SELECT dbsource AS side, list(DISTINCT subject_id) AS members
    FROM icustays SEMI JOIN ({ICU_COHORT_SQL}) USING (icustay_id) GROUP BY dbsource)
SELECT a.side AS side_a, b.side AS side_b, len(a.members) AS patients_a, len(b.members) AS patients_b,
       len(list_intersect(a.members, b.members)) AS n_shared, n_shared > 0 AS leaks
FROM sides a JOIN sides b ON a.side < b.side
"""


def group_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients who would leak across splits if the cohort were split by source system."""
    return splits.patient_overlap(
        standard_extracts(spark, data_dir).stays(), "dbsource"
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded sample of exactly 3,000 stays, for analyses too expensive to run on the full matrix."""
    study = Study(spark, data_dir)
    stays = study.stays()
    n_population = stays.agg(count("*")).scalar().alias("n_population")
    return splits.sample_stays(stays, SAMPLE_STAYS, study.config.seed).select(
        "draw", n_population, *stays.columns
    )
