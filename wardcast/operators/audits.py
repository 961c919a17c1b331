"""Data quality audits of the rows kept and dropped by cohort selection and event cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardcast.config import CohortRules
from wardcast.functions.literals import array_literal
from wardcast.functions.numeric import is_not_null_or_nan
from wardcast.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from wardcast.operators.cohort import stay_seconds
from wardcast.operators.events import (
    is_in_window,
    is_plausible,
    events_with_join_keys,
    windows_with_join_keys,
    join_keys,
    is_not_error,
)
from wardcast.operators.joins import join_skew_aware, join_null_safe
from wardcast.runtime import checkpoint
from wardcast.sources.concepts import ConceptMap, EventSource


def count_cleaning_outcomes(
    events: DataFrame,
    cohort: DataFrame,
    source: EventSource,
    concepts: ConceptMap,
    hours: int,
) -> DataFrame:
    """Count the events kept and those dropped by each cleaning rule. Every event is counted exactly once.

    Events are shuffled at most once, for the join with the observation windows. Cohort membership
    is checked afterwards, on the aggregated counts.
    """
    outcome = (
        when(col("concept").isNull(), "unmapped")
        .when(~is_not_null_or_nan("valuenum"), "no_value")
        .when(~is_not_error(source), "flagged_error")
        .when(col("intime").isNull(), "outside_window")
        .when(~is_plausible(), "implausible")
        .otherwise("kept")
    )
    join_inputs = events_with_join_keys(events, source), _disjoint_windows(
        cohort, source, hours
    )
    joined = join_skew_aware(
        *join_inputs,
        join_keys(source),
        "left",
        spread_by="charttime",
        condition=is_in_window(),
    )
    counts_by_key = (
        joined.join(concepts.table, "itemid", "left")
        .groupBy(source.stay_key, outcome.alias("outcome"))
        .count()
    )
    cohort_keys = cohort.select(
        source.stay_key, lit(True).alias("in_cohort")
    ).distinct()
    return (
        counts_by_key.join(cohort_keys, source.stay_key, "left")
        .groupBy(
            when(col("in_cohort"), col("outcome"))
            .otherwise("no_cohort_stay")
            .alias("outcome")
        )
        .agg(F.sum("count").alias("n_rows"))
    )


def _disjoint_windows(cohort: DataFrame, source: EventSource, hours: int) -> DataFrame:
    """Truncate each cohort window at the next window's start for the same key, so no event matches twice."""
    starts = cohort.select(source.stay_key, "intime")
    if not source.key_is_shared:
        return windows_with_join_keys(starts, source, hours)
    next_start = lead("intime").over(
        Window.partitionBy(source.stay_key, "day").orderBy("intime")
    )
    return windows_with_join_keys(starts.distinct(), source, hours).withColumn(
        "window_end", least("window_end", next_start)
    )


def code_usage(events: DataFrame, items: DataFrame, concepts: ConceptMap) -> DataFrame:
    """Return the hospital dictionary label and usage counts for each configured item code."""
    usage = (
        events.filter(concepts.has_code())
        .join(concepts.table, "itemid")
        .groupBy("itemid", "subject_id")
        .agg(count("*").alias("n_events"), count_if(is_plausible()).alias("n_in_range"))
        .groupBy("itemid")
        .agg(
            F.sum("n_events").alias("n_events"),
            count("subject_id").alias("n_patients"),
            F.sum("n_in_range").alias("n_in_range"),
        )
    )
    item_labels = items.join(concepts.table, "itemid", "left_semi").select(
        "itemid", lit(True).alias("listed"), "label"
    )
    return (
        concepts.table.join(broadcast(item_labels), "itemid", "left")
        .join(broadcast(usage), "itemid", "left")
        .fillna({"listed": False, "n_events": 0, "n_patients": 0, "n_in_range": 0})
    )


def system_coverage(
    stays: DataFrame, aggregates: DataFrame, concepts: ConceptMap
) -> DataFrame:
    """Compute stay coverage and the mean of stay means per charting system, for concepts seen in any system."""
    stay_systems = stays.select("icustay_id", "dbsource")
    measured = checkpoint(
        aggregates.join(stay_systems, "icustay_id")
        .groupBy("dbsource", "concept")
        .agg(count("*").alias("n_measured"), avg("mean").alias("mean_of_means"))
    )
    expected = (
        stay_systems.groupBy("dbsource")
        .agg(count("*").alias("n_stays"))
        .withColumn("concept", explode(array_literal(concepts.names, "string")))
        .join(measured, "concept", "left_semi")
    )
    return (
        join_null_safe(expected, measured, ["dbsource", "concept"], "left")
        .fillna({"n_measured": 0})
        .withColumn("coverage", col("n_measured") / col("n_stays"))
        .select(
            "dbsource", "concept", "n_stays", "n_measured", "coverage", "mean_of_means"
        )
    )


def cohort_attrition(
    icustays: DataFrame,
    demographics: DataFrame,
    vitals: DataFrame,
    config: CohortRules = CohortRules(),
) -> DataFrame:
    """Count the stays and patients remaining after each inclusion criterion, from all stays to the model matrix."""
    criteria = {
        "all_stays": lit(True),
        "ended": stay_seconds().isNotNull(),
        f"at_least_{config.min_hours}h": stay_seconds()
        >= config.min_hours * SECONDS_PER_HOUR,
        f"at_most_{config.max_days}d": stay_seconds()
        <= config.max_days * SECONDS_PER_DAY,
        "has_demographics": col("described").isNotNull(),
        "has_vitals": col("charted").isNotNull(),
    }
    failed_indices = [
        when(~condition, index) for index, condition in enumerate(criteria.values())
    ]
    stays = (
        icustays.join(
            demographics.select("icustay_id", lit(True).alias("described")),
            "icustay_id",
            "left",
        )
        .join(
            vitals.select("icustay_id", lit(True).alias("charted")).distinct(),
            "icustay_id",
            "left",
        )
        .select(
            "subject_id", coalesce(*failed_indices, lit(len(criteria))).alias("passed")
        )
    )
    steps = range(1, len(criteria) + 1)
    remaining_counts = [
        count_if(col("passed") >= step).alias(f"left_{step}") for step in steps
    ]
    rows = [
        struct(
            lit(step).alias("step"),
            lit(rule).alias("rule"),
            zeroifnull(F.sum(f"left_{step}")).alias("n_stays"),
            count_if(col(f"left_{step}") > 0).alias("n_patients"),
            zeroifnull(F.sum(f"left_{max(step - 1, 1)}") - F.sum(f"left_{step}")).alias(
                "n_dropped"
            ),
        )
        for step, rule in zip(steps, criteria)
    ]
    return (
        stays.groupBy("subject_id")
        .agg(*remaining_counts)
        .agg(array(*rows).alias("rows"))
        .select(inline("rows"))
    )
