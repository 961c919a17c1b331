"""Per-concept statistics over a patient's full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from wardcast.operators.aggregates import concept_statistics
from wardcast.operators.events import harmonise, is_plausible
from wardcast.operators.quantiles import MEDIAN, exact_quantiles
from wardcast.operators.ranking import MAX_WINDOW_ROWS, find_oversized_keys
from wardcast.runtime import broadcast_if_small, checkpoint_as_parquet
from wardcast.sources.concepts import ConceptMap, EventSource

PATIENT_CONCEPT_KEYS = ("subject_id", "concept")
HISTORY_STATISTICS = (
    "n",
    "n_admissions",
    "mean",
    "min",
    "max",
    "median",
    "std",
    "first_charttime",
    "last_charttime",
)


def patient_statistics(
    events: DataFrame,
    source: EventSource,
    concepts: ConceptMap,
    max_buffered_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Compute ``HISTORY_STATISTICS`` per patient and concept over plausible values, including those outside admissions.

    Spark's ``median`` buffers a group's values in one task, so it is only used for patients with at most
    ``max_buffered_rows`` events. The rest use the count-based ``exact_quantiles``. Both methods are exact.
    """
    values = harmonise(
        events, source, concepts, carry=("subject_id", "hadm_id")
    ).filter(is_plausible())
    oversized_keys = find_oversized_keys(
        events, "subject_id", max_buffered_rows
    ).withColumn("oversized", lit(True))
    n_oversized = oversized_keys.count()
    values = values.join(
        broadcast_if_small(oversized_keys, n_oversized), "subject_id", "left"
    )
    statistics = concept_statistics(
        values,
        expr("count(DISTINCT hadm_id) AS n_admissions"),
        expr("median(if(oversized, NULL, valuenum)) AS median"),
        expr("min(charttime) AS first_charttime"),
        expr("max(charttime) AS last_charttime"),
        keys=PATIENT_CONCEPT_KEYS,
    )
    if n_oversized:
        skewed = checkpoint_as_parquet(
            values.filter("oversized").select(*PATIENT_CONCEPT_KEYS, "valuenum"),
            "long-records",
        )
        medians = exact_quantiles(
            skewed,
            PATIENT_CONCEPT_KEYS,
            "valuenum",
            MEDIAN,
            n_oversized * len(concepts.names),
        )
        medians = medians.selectExpr(*PATIENT_CONCEPT_KEYS, "median AS counted_median")
        statistics = statistics.join(medians, list(PATIENT_CONCEPT_KEYS), "left")
        statistics = statistics.withColumn(
            "median", coalesce("median", "counted_median")
        )
    return statistics.select(*PATIENT_CONCEPT_KEYS, *HISTORY_STATISTICS)
