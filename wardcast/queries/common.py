"""Shared helpers for the predefined queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardcast.plans.extracts import Extracts
from wardcast.runtime import scratch_folder
from wardcast.sources.catalog import Catalog
from wardcast.sources.reports import Reports


def standard_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    """Return lazy extracts for the default cohort: stays of 24 hours to 60 days, with a 24-hour observation window."""
    return Extracts(Catalog(spark, data_dir))


def scratch_reports(spark: SparkSession, label: str) -> Reports:
    """A new folder, under ``spark.checkpoint.dir``, for the tables that a query writes on its way."""
    return Reports(spark, scratch_folder(spark, label))
