"""Build and profile the feature matrix for a study's configuration, before any model is fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wardcast.plans.study import Study
from wardcast.sources.reports import Reports


def run_preparation(study: Study, reports: Reports) -> DataFrame:
    """Write the wide matrix with both targets, then write and return each feature's non-null count and mean per class.

    The ``extracts`` column is 'reused' if every extract was a cache hit, and 'computed' otherwise.
    """
    matrix = study.matrix
    cache_hits = study.extracts.reused
    feature_stats = (
        matrix.long()
        .groupBy("feature", "los_class")
        .agg(
            expr("count(*) AS n_stays"),
            expr("count(value) AS n_present"),
            expr("avg(value) AS mean"),
        )
    )
    cache_status = "reused" if cache_hits and all(cache_hits.values()) else "computed"
    outputs = reports.write_all(
        matrix=matrix.wide(),
        matrix_features=matrix.layout.to_table(study.spark),
        features_by_class=feature_stats.withColumn("extracts", lit(cache_status)),
    )
    return outputs["features_by_class"]
