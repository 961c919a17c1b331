"""Queries that validate and ingest a delivery of CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardcast.runtime import scratch_folder
from wardcast.sources.catalog import Catalog
from wardcast.sources.csv_records import validate_files, ingest_delivery
from wardcast.sources.store import VersionedTable


def ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with at most 100 invalid records into typed tables, and return each file's validation result."""
    return ingest_delivery(
        Catalog(spark, data_dir)["csv_records"], scratch_folder(spark, "delivery")
    )


def ingest_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows from accepted chart event files into a typed table and return it."""
    return _load_typed_table(spark, data_dir, "chartevents")


def ingest_admission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows from accepted admission files into a typed table and return it, preserving free text."""
    return _load_typed_table(spark, data_dir, "admissions")


def _load_typed_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    records = Catalog(spark, data_dir)["csv_records"].filter(col("table_name") == table)
    return VersionedTable(spark, scratch_folder(spark, table)).replace(
        validate_files(records, [table]).accepted_rows(table)
    )
