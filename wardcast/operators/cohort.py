"""Cohort selection and admission-time demographics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardcast.config import CohortRules
from wardcast.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    age_in_years,
    elapsed_seconds,
)
from wardcast.operators.joins import join_skew_aware
from wardcast.operators.ranking import (
    MAX_WINDOW_ROWS,
    number_in_slices,
    number_in_windows,
)

COHORT_COLUMNS = ("icustay_id", "subject_id", "hadm_id", "intime", "los_icu_days")
ADMISSION_CATEGORIES = (
    "admission_type",
    "admission_location",
    "insurance",
    "ethnicity",
)


def stay_seconds() -> Column:
    """Compute stay duration in seconds from ``intime`` and ``outtime``; the source ``los`` column is unreliable."""
    return elapsed_seconds("intime", "outtime")


def filter_eligible_stays(
    icustays: DataFrame, config: CohortRules = CohortRules()
) -> DataFrame:
    """Filter stays to the configured duration range, keeping all columns and adding the target ``los_icu_days``."""
    is_eligible = stay_seconds().between(
        config.min_hours * SECONDS_PER_HOUR, config.max_days * SECONDS_PER_DAY
    )
    stays = icustays.filter(is_eligible).withColumn(
        "los_icu_days", stay_seconds() / SECONDS_PER_DAY
    )
    return stays.orderBy("icustay_id").limit(config.limit) if config.limit else stays


def select_cohort(
    icustays: DataFrame, config: CohortRules = CohortRules()
) -> DataFrame:
    """Return one row per eligible stay with its ids, ICU admission time and length of stay in days."""
    return filter_eligible_stays(icustays, config).select(*COHORT_COLUMNS)


def numbered_cohort(icustays: DataFrame, config: CohortRules) -> DataFrame:
    """Return the cohort with a ``position`` row number ordered by ascending ``icustay_id``."""
    add_row_numbers = (
        number_in_windows
        if config.limit and config.limit <= MAX_WINDOW_ROWS
        else number_in_slices
    )
    numbered = add_row_numbers(
        select_cohort(icustays, config), [], ["icustay_id"], "position"
    )
    return numbered.select("icustay_id", "position", *COHORT_COLUMNS[1:])


def stay_durations(
    icustays: DataFrame, config: CohortRules = CohortRules()
) -> DataFrame:
    """Return ``los_hours`` for completed stays up to the maximum duration. No minimum is applied."""
    completed_stays = icustays.filter(
        stay_seconds() <= config.max_days * SECONDS_PER_DAY
    )
    durations = completed_stays.select(
        "icustay_id", (stay_seconds() / SECONDS_PER_HOUR).alias("los_hours")
    )
    return (
        durations.orderBy("icustay_id").limit(config.limit)
        if config.limit
        else durations
    )


def started_stays(icustays: DataFrame) -> DataFrame:
    """Return stays with a non-null ``intime``, whether completed or ongoing."""
    return icustays.filter(col("intime").isNotNull())


def open_stays(icustays: DataFrame) -> DataFrame:
    """Return ongoing stays, which have an ``intime`` but no ``outtime``."""
    return started_stays(icustays).filter(col("outtime").isNull())


def demographics(
    stays: DataFrame, admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return admission-time attributes for stays with matching admission and patient records. Age is not capped."""
    id_cols = ("icustay_id", "subject_id", "hadm_id")
    enriched = stays.select(*id_cols, "first_careunit")
    for join_key, lookup in [
        ("hadm_id", admissions.select("hadm_id", "admittime", *ADMISSION_CATEGORIES)),
        ("subject_id", patients.select("subject_id", "gender", "dob")),
    ]:
        enriched = join_skew_aware(
            enriched, lookup, [join_key], spread_by="icustay_id", counted=stays
        )
    age = age_in_years("dob", "admittime").alias("age_years")
    return enriched.select(
        *id_cols, "gender", *ADMISSION_CATEGORIES, "first_careunit", age
    )
