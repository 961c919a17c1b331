"""Data quality queries that audit dropped rows, missingness and item code usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardcast.config import CANDIDATE_WINDOWS
from wardcast.operators import audits, describe
from wardcast.operators.events import first_window_events
from wardcast.operators.joins import union_labelled
from wardcast.queries.cohort import (
    COHORT_DEMOGRAPHICS_SQL,
    ICU_COHORT_SQL,
    TIMED_STAYS_SQL,
)
from wardcast.queries.common import standard_extracts
from wardcast.queries.events import (
    LAB_WINDOW_AGGREGATES_SQL,
    VITAL_WINDOW_AGGREGATES_SQL,
)
from wardcast.sources.catalog import Catalog
from wardcast.sources.concepts import EVENT_SOURCES, VITALS

ALL_AGGREGATES_SQL = f"""
SELECT 'vital' AS source, '' AS prefix, * FROM ({VITAL_WINDOW_AGGREGATES_SQL})
UNION ALL SELECT 'lab', 'lab_', * FROM ({LAB_WINDOW_AGGREGATES_SQL})
"""

EVENT_CLEANING_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{source.name}' AS source, outcome, count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS share FROM (
        SELECT CASE
            WHEN NOT EXISTS (FROM ({ICU_COHORT_SQL}) c WHERE c.{source.stay_key} = e.{source.stay_key})
                THEN 'no_cohort_stay'
            WHEN concept IS NULL THEN 'unmapped'
            WHEN valuenum IS NULL OR isnan(valuenum) THEN 'no_value'
            WHEN {"error <> 0" if source.has_error_flag else "false"} THEN 'flagged_error'
            WHEN NOT EXISTS (FROM ({ICU_COHORT_SQL}) c WHERE c.{source.stay_key} = e.{source.stay_key}
                AND charttime >= intime AND charttime < intime + INTERVAL 24 HOUR) THEN 'outside_window'
            WHEN valuenum < lo OR valuenum > hi THEN 'implausible'
            ELSE 'kept' END AS outcome
        FROM {source.events_table} e LEFT JOIN {source.concepts_table} USING (itemid))
    GROUP BY outcome
    """ for source in EVENT_SOURCES)


def event_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all chart and lab rows by outcome: retained for first-day aggregation or dropped by a specific rule."""
    extracts = standard_extracts(spark, data_dir)
    catalog = extracts.catalog
    cohort = extracts.cohort()
    window_hours = extracts.config.window_hours
    outcomes = {
        source.name: audits.count_cleaning_outcomes(
            catalog[source.events_table],
            cohort,
            source,
            catalog.concepts(source),
            window_hours,
        )
        for source in EVENT_SOURCES
    }
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("source"))
    return union_labelled("source", outcomes).withColumn("share", share)


CONCEPT_CODE_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{source.name}' AS source, c.itemid, concept, lo, hi, d.itemid IS NOT NULL AS listed, label,
           count(e.row_id) AS n_events, count(DISTINCT subject_id) AS n_patients,
           count(*) FILTER (valuenum BETWEEN lo AND hi) AS n_in_range
    FROM {source.concepts_table} c LEFT JOIN {source.items_table} d ON d.itemid = c.itemid
    LEFT JOIN {source.events_table} e ON e.itemid = c.itemid GROUP BY ALL
    """ for source in EVENT_SOURCES)


def concept_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each configured item code against the hospital's dictionary and report its usage in the events."""
    catalog = Catalog(spark, data_dir)
    usage = {
        s.name: audits.code_usage(
            catalog[s.events_table], catalog[s.items_table], catalog.concepts(s)
        )
        for s in EVENT_SOURCES
    }
    return union_labelled("source", usage)


SOURCE_SYSTEM_COVERAGE_SQL = f"""
WITH vitals AS ({VITAL_WINDOW_AGGREGATES_SQL}),
expected AS (
    SELECT icustay_id, dbsource, unnest((SELECT list(DISTINCT concept) FROM vitals)) AS concept
    FROM icustays SEMI JOIN ({ICU_COHORT_SQL}) USING (icustay_id))
SELECT dbsource, concept, count(*) AS n_stays, count(mean) AS n_measured, n_measured / n_stays AS coverage,
       avg(mean) AS mean_of_means
FROM expected LEFT JOIN vitals USING (icustay_id, concept) GROUP BY dbsource, concept
"""


def source_system_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vital sign's coverage and mean per source system, to check that the systems are comparable."""
    extracts = standard_extracts(spark, data_dir)
    return audits.system_coverage(
        extracts.stays(), extracts.aggregates(VITALS), extracts.catalog.concepts(VITALS)
    )


MATRIX_STAYS_SQL = f"""
SELECT * FROM ({ICU_COHORT_SQL}) SEMI JOIN ({COHORT_DEMOGRAPHICS_SQL}) USING (icustay_id)
SEMI JOIN ({VITAL_WINDOW_AGGREGATES_SQL}) USING (icustay_id)
"""

COHORT_ATTRITION_SQL = f"""
SELECT *, coalesce(lag(n_stays) OVER (ORDER BY step) - n_stays, 0) AS n_dropped FROM (
    SELECT 1 AS step, 'all_stays' AS rule, count(*) AS n_stays, count(DISTINCT subject_id) AS n_patients FROM icustays
    UNION ALL SELECT 2, 'ended', count(*), count(DISTINCT subject_id) FROM ({TIMED_STAYS_SQL}) WHERE seconds IS NOT NULL
    UNION ALL SELECT 3, 'at_least_24h', count(*), count(DISTINCT subject_id) FROM ({TIMED_STAYS_SQL})
        WHERE seconds >= 86400
    UNION ALL SELECT 4, 'at_most_60d', count(*), count(DISTINCT subject_id) FROM ({ICU_COHORT_SQL})
    UNION ALL SELECT 5, 'has_demographics', count(*), count(DISTINCT subject_id) FROM ({COHORT_DEMOGRAPHICS_SQL})
    UNION ALL SELECT 6, 'has_vitals', count(*), count(DISTINCT subject_id) FROM ({MATRIX_STAYS_SQL}))
"""


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays and patients remaining after each inclusion criterion for the feature matrix."""
    extracts = standard_extracts(spark, data_dir)
    return audits.cohort_attrition(
        extracts.catalog["icustays"], extracts.demographics(), extracts.events(VITALS)
    )


CONCEPT_MISSINGNESS_SQL = f"""
SELECT *, rank <= 30 AS in_top_30 FROM (
    SELECT source, concept, n_measured, 1 - n_measured / (SELECT count(*) FROM ({ICU_COHORT_SQL})) AS missing_fraction,
           row_number() OVER (ORDER BY n_measured, concept, source)::INTEGER AS rank
    FROM (SELECT source, prefix || concept AS concept, count(*) AS n_measured FROM ({ALL_AGGREGATES_SQL}) GROUP BY ALL))
"""


def concept_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vital and lab concepts by the fraction of cohort stays with no first-day measurement."""
    extracts = standard_extracts(spark, data_dir)
    return describe.concept_missingness(
        extracts.cohort(), extracts.aggregates_by_source()
    )


def approx_concept_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast estimate of missingness per concept and candidate window directly from the events."""
    extracts = standard_extracts(spark, data_dir)
    catalog = extracts.catalog
    cohort = extracts.cohort()
    events = {
        s.name: first_window_events(
            catalog[s.events_table], cohort, s, catalog.concepts(s), CANDIDATE_WINDOWS
        )
        for s in EVENT_SOURCES
    }
    return describe.estimated_missingness(union_labelled("source", events), cohort)


INFORMATIVE_MISSINGNESS_SQL = f"""
WITH seen AS ({ALL_AGGREGATES_SQL}),
expected AS (
    SELECT icustay_id, los_icu_days,
           unnest((SELECT list(DISTINCT {{source: source, concept: concept}}) FROM seen), recursive := true)
    FROM ({ICU_COHORT_SQL}))
SELECT source, concept, (n IS NOT NULL)::INTEGER AS measured, count(*) AS n_stays, avg(los_icu_days) AS los_mean,
       avg((los_icu_days > 7)::INTEGER) AS share_long
FROM expected LEFT JOIN seen USING (icustay_id, source, concept) GROUP BY ALL
"""


def informative_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare length of stay with and without each concept measured, to check whether missingness is predictive."""
    extracts = standard_extracts(spark, data_dir)
    return describe.informative_missingness(
        extracts.cohort(), extracts.labelled_aggregates()
    )
