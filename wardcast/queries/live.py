"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators.aggregates import STATISTICS
from wardcast.plans.study import Study
from wardcast.queries.events import window_events_sql
from wardcast.queries.models import fit_and_store_scorer
from wardcast.runtime import scratch_folder
from wardcast.sources.catalog import Catalog
from wardcast.sources.concepts import LABS, VITALS, EventSource
from wardcast.streaming.aggregates import (
    live_aggregates,
    live_intensity,
    build_prediction_job,
)
from wardcast.streaming.ingest import StreamingIngestJob
from wardcast.streaming.sources import read_table_stream


def stream_chart_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest chart event files as a stream, and summarise each file's validation result and stored rows."""
    job = StreamingIngestJob(
        read_table_stream(Catalog(spark, data_dir), "csv_records"),
        scratch_folder(spark, "live-ingest"),
    )
    job.start().awaitTermination()
    return job.report()


def stream_vital_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the cohort's first-day vitals from the chart event stream."""
    return _streamed_aggregates(spark, data_dir, VITALS)


def stream_lab_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the cohort's first-day lab results from the lab event stream."""
    return _streamed_aggregates(spark, data_dir, LABS)


def _streamed_aggregates(
    spark: SparkSession, data_dir: str, source: EventSource
) -> DataFrame:
    job = live_aggregates(
        Catalog(spark, data_dir), scratch_folder(spark, "live-aggregates"), [source]
    )
    job.start().awaitTermination()
    return job.statistics.read().select("icustay_id", "concept", *STATISTICS)


MONITORING_INTENSITY_SQL = f"""
SELECT icustay_id, v.n AS n_measurements_total, v.concepts AS n_concepts_observed, l.n AS lab_n_measurements_total,
       l.concepts AS lab_n_concepts_observed, greatest(v.latest, l.latest) AS last_charttime
FROM (SELECT icustay_id, count(*) AS n, count(DISTINCT concept) AS concepts, max(charttime) AS latest
      FROM ({window_events_sql(VITALS, "FROM icustays")}) GROUP BY icustay_id) v
FULL JOIN (SELECT icustay_id, count(*) AS n, count(DISTINCT concept) AS concepts, max(charttime) AS latest
           FROM ({window_events_sql(LABS, "FROM icustays")}) GROUP BY icustay_id) l USING (icustay_id)
"""


def stream_intensity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-day monitoring intensity for completed and open stays from both event streams."""
    job = live_intensity(
        Catalog(spark, data_dir), scratch_folder(spark, "live-intensity")
    )
    job.start().awaitTermination()
    return job.stays.read()


def stream_los_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stay with a saved model, upserting its prediction as qualifying first-day events arrive."""
    study = Study(spark, data_dir)
    job = build_prediction_job(
        study.extracts.catalog,
        scratch_folder(spark, "live-scoring"),
        fit_and_store_scorer(study),
    )
    job.start().awaitTermination()
    return job.stays.read()
