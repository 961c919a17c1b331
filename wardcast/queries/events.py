"""Queries that clean and aggregate chart and lab events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardcast.config import CANDIDATE_WINDOWS, CohortRules, StudyConfig
from wardcast.functions.times import SECONDS_PER_HOUR, elapsed_seconds
from wardcast.operators import timeline
from wardcast.operators.aggregates import STATISTICS, aggregate_by_window
from wardcast.operators.cohort import filter_eligible_stays
from wardcast.operators.events import harmonise, is_plausible
from wardcast.operators.history import HISTORY_STATISTICS, patient_statistics
from wardcast.operators.joins import union_all, union_labelled
from wardcast.plans.extracts import Extracts
from wardcast.queries.cohort import (
    COHORT_DEMOGRAPHICS_SQL,
    ICU_COHORT_SQL,
    TIMED_STAYS_SQL,
)
from wardcast.queries.common import standard_extracts
from wardcast.runtime import scratch_folder
from wardcast.sources.cache import ResultCache
from wardcast.sources.catalog import Catalog
from wardcast.sources.concepts import EVENT_SOURCES, LABS, VITALS, EventSource

STATISTICS_SQL = """
count(*) AS n, avg(valuenum) AS mean, min(valuenum) AS min, max(valuenum) AS max, stddev_samp(valuenum) AS std
"""


def window_events_sql(
    source: EventSource, stays_sql: str = ICU_COHORT_SQL, hours: int = 24
) -> str:
    """Build SQL that selects a source's valid events within the first ``hours`` of the given stays."""
    return f"""
    SELECT s.icustay_id, s.hadm_id, s.intime, e.row_id, e.itemid, concept, charttime, valuenum
    FROM ({stays_sql}) s JOIN {source.events_table} e USING ({source.stay_key}) JOIN {source.concepts_table} USING (itemid)
    WHERE valuenum BETWEEN lo AND hi AND charttime >= intime AND charttime < intime + INTERVAL {hours} HOUR
    {"AND coalesce(error, 0) = 0" if source.has_error_flag else ""}
    """


def aggregates_sql(
    source: EventSource, stays_sql: str = ICU_COHORT_SQL, hours: int = 24
) -> str:
    """Build SQL that aggregates the events from ``window_events_sql`` by stay and concept."""
    events_sql = window_events_sql(source, stays_sql, hours)
    return (
        f"SELECT icustay_id, concept, {STATISTICS_SQL} FROM ({events_sql}) GROUP BY ALL"
    )


VITAL_WINDOW_AGGREGATES_SQL = aggregates_sql(VITALS)


def vital_window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vital sign's count, mean, min, max and standard deviation over each cohort stay's first 24 hours."""
    return standard_extracts(spark, data_dir).aggregates(VITALS)


LAB_WINDOW_AGGREGATES_SQL = aggregates_sql(LABS)


def lab_window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each lab test over each cohort stay's first 24 hours.

    Lab results have no stay ID, so they are joined on admission and time.
    """
    return standard_extracts(spark, data_dir).aggregates(LABS)


PATIENT_HISTORY_SQL = " UNION ALL ".join(f"""
    SELECT subject_id, '{source.name}' AS source, concept, count(*) AS n, count(DISTINCT hadm_id) AS n_admissions,
           avg(valuenum) AS mean, min(valuenum) AS min, max(valuenum) AS max, median(valuenum) AS median,
           stddev_samp(valuenum) AS std, min(charttime) AS first_charttime, max(charttime) AS last_charttime
    FROM {source.events_table} JOIN {source.concepts_table} USING (itemid)
    WHERE valuenum BETWEEN lo AND hi {"AND coalesce(error, 0) = 0" if source.has_error_flag else ""}
    GROUP BY subject_id, concept
    """ for source in EVENT_SOURCES)


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every vital sign and lab test over each patient's full history, including outpatient visits."""
    catalog = Catalog(spark, data_dir)
    stats_by_source = {
        source.name: patient_statistics(
            catalog[source.events_table], source, catalog.concepts(source)
        )
        for source in EVENT_SOURCES
    }
    return union_labelled("source", stats_by_source).select(
        "subject_id", "source", "concept", *HISTORY_STATISTICS
    )


HARMONIZED_EVENTS_SQL = " UNION ALL ".join(f"""
    SELECT '{source.name}' AS source, row_id, itemid, concept, charttime, valuenum,
           valuenum BETWEEN lo AND hi AS plausible
    FROM {source.events_table} JOIN {source.concepts_table} USING (itemid)
    WHERE NOT isnan(valuenum) {"AND coalesce(error, 0) = 0" if source.has_error_flag else ""}
    """ for source in EVENT_SOURCES)


def harmonize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all valid chart and lab values to shared concepts and flag the plausible ones, regardless of stay or time."""
    catalog = Catalog(spark, data_dir)
    columns = (
        "row_id",
        "itemid",
        "concept",
        "charttime",
        "valuenum",
        is_plausible().alias("plausible"),
    )
    events = {
        s.name: harmonise(catalog[s.events_table], s, catalog.concepts(s))
        for s in EVENT_SOURCES
    }
    return union_labelled(
        "source", {name: df.select(*columns) for name, df in events.items()}
    )


CLEAN_WINDOW_VITALS_SQL = f"""
SELECT row_id, icustay_id, concept, itemid, charttime, valuenum FROM ({window_events_sql(VITALS)})
"""


def clean_window_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned vital sign measurements from each cohort stay's first 24 hours, before aggregation."""
    events = standard_extracts(spark, data_dir).events(VITALS)
    return events.select(
        "row_id", "icustay_id", "concept", "itemid", "charttime", "valuenum"
    )


ADMISSION_INTERVAL_JOIN_SQL = f"""
SELECT icustay_id, hadm_id, row_id, concept, charttime, valuenum,
       date_sub('second', intime, charttime) / 3600 AS hours_since_entry
FROM ({window_events_sql(LABS, hours=48)})
"""


def admission_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned lab result to every cohort stay in the same admission whose first 48 hours contain it."""
    events = standard_extracts(spark, data_dir).events(LABS, hours=48)
    hours = (elapsed_seconds("intime", "charttime") / SECONDS_PER_HOUR).alias(
        "hours_since_entry"
    )
    return events.select(
        "icustay_id", "hadm_id", "row_id", "concept", "charttime", "valuenum", hours
    )


WINDOW_SWEEP_AGGREGATES_SQL = " UNION ALL ".join(
    f"SELECT {hours} AS window_hours, '{source.name}' AS source, * FROM ({aggregates_sql(source, stays_sql, hours)})"
    for hours in CANDIDATE_WINDOWS
    for stays_sql in [
        f"SELECT * FROM ({TIMED_STAYS_SQL}) WHERE seconds BETWEEN {hours} * 3600 AND 60 * 86400"
    ]
    for source in EVENT_SOURCES
)


def window_sweep_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vitals and labs over windows of 6, 24, 48 and 72 hours, each for stays that last at least that long."""
    catalog = Catalog(spark, data_dir)
    stays = filter_eligible_stays(
        catalog["icustays"], CohortRules(min_hours=min(CANDIDATE_WINDOWS))
    )
    aggregates = {
        source.name: aggregate_by_window(
            catalog[source.events_table],
            stays,
            source,
            catalog.concepts(source),
            CANDIDATE_WINDOWS,
        )
        for source in EVENT_SOURCES
    }
    return union_labelled("source", aggregates).select(
        "window_hours", "source", "icustay_id", "concept", *STATISTICS
    )


STAY_TIMELINE_SQL = """
SELECT icustay_id, row_number() OVER (PARTITION BY icustay_id ORDER BY charttime, e.row_id) AS seq, charttime,
       date_sub('second', intime, charttime) / 86400 AS day_fraction, concept, itemid, valuenum AS value
FROM icustays JOIN chartevents e USING (icustay_id) JOIN vital_concepts USING (itemid)
WHERE NOT isnan(valuenum) AND coalesce(error, 0) = 0 AND charttime >= intime AND charttime < intime + INTERVAL 48 HOUR
"""


def stay_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's vital signs for its first 48 hours, numbered chronologically, including implausible values."""
    catalog = Catalog(spark, data_dir)
    return timeline.stay_timeline(
        catalog["chartevents"], catalog["icustays"], catalog.concepts(VITALS)
    )


POPULATION_BAND_SQL = f"""
WITH bands AS (
    SELECT concept, avg(mean) AS pop_mean, stddev_samp(mean) AS pop_std
    FROM ({VITAL_WINDOW_AGGREGATES_SQL}) GROUP BY concept HAVING count(*) > 1)
SELECT icustay_id, concept, pop_mean, pop_std, count(*) AS n_points,
       count(*) FILTER (value < pop_mean - pop_std) AS n_below, count(*) FILTER (value > pop_mean + pop_std) AS n_above
FROM ({STAY_TIMELINE_SQL}) JOIN ({ICU_COHORT_SQL}) USING (icustay_id) JOIN bands USING (concept)
GROUP BY icustay_id, concept, pop_mean, pop_std
"""


def population_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort stay's vital sign readings more than one standard deviation below or above the cohort mean."""
    extracts = standard_extracts(spark, data_dir)
    catalog = extracts.catalog
    points = timeline.timeline_points(
        catalog["chartevents"], extracts.cohort(), catalog.concepts(VITALS)
    )
    return timeline.population_band(points, extracts.aggregates(VITALS))


LOAD_COHORT_SQL = f"""
WITH vitals AS ({window_events_sql(VITALS)}), labs AS ({window_events_sql(LABS)})
SELECT icustay_id, subject_id, hadm_id, los_icu_days,
       icustay_id IN (SELECT icustay_id FROM ({COHORT_DEMOGRAPHICS_SQL})) AS has_demographics,
       (SELECT count(DISTINCT concept) FROM vitals e WHERE e.icustay_id = c.icustay_id) AS n_vital_concepts,
       (SELECT count(*) FROM vitals e WHERE e.icustay_id = c.icustay_id) AS n_vital_values,
       (SELECT count(DISTINCT concept) FROM labs e WHERE e.icustay_id = c.icustay_id) AS n_lab_concepts,
       (SELECT count(*) FROM labs e WHERE e.icustay_id = c.icustay_id) AS n_lab_values
FROM ({ICU_COHORT_SQL}) c
"""


def load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the cohort, demographics and aggregates, and return a per-stay summary of the stored tables."""
    extracts = Extracts(
        Catalog(spark, data_dir),
        cache=ResultCache(spark, scratch_folder(spark, "extracts")),
    )
    extracts.load()
    return extracts.overview()


CACHED_EXTRACTS_SQL = " UNION ALL ".join(
    f"""SELECT {call_no} AS call_no, '{tag}' AS tag, {hours} AS window_hours,
               '{"computed" if call_no in cache_miss_calls else "reused"}' AS status, count(*) AS n_rows FROM ({extract_sql})"""
    for call_no, hours in enumerate((24, 24, 48), start=1)
    for tag, extract_sql, cache_miss_calls in [
        ("cohort", ICU_COHORT_SQL, [1]),
        ("demo", COHORT_DEMOGRAPHICS_SQL, [1]),
        ("agg", aggregates_sql(VITALS, hours=hours), [1, 3]),
        ("lab_agg", aggregates_sql(LABS, hours=hours), [1, 3]),
    ]
)


def cached_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts for windows of 24, 24 and 48 hours through a shared cache, and report cache hits and misses."""
    catalog = Catalog(spark, data_dir)
    cache = ResultCache(spark, scratch_folder(spark, "extracts"))
    summaries = []
    for call_no, hours in enumerate((24, 24, 48), start=1):
        extracts = Extracts(catalog, StudyConfig(window_hours=hours), cache)
        for tag, df in extracts.load().items():
            status = "reused" if extracts.reused[tag] else "computed"
            labels = {
                "call_no": call_no,
                "tag": tag,
                "window_hours": hours,
                "status": status,
            }
            summaries.append(
                df.agg(
                    *[lit(v).alias(name) for name, v in labels.items()],
                    count("*").alias("n_rows"),
                )
            )
    return union_all(summaries)
