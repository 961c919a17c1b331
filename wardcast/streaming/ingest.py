"""Streaming ingestion of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardcast.runtime import broadcast_if_small, checkpoint
from wardcast.sources.csv_records import (
    LOADED,
    FileValidationResult,
    parse_valid_rows,
    build_validation_report,
)
from wardcast.sources.store import BatchId, UpsertTable, VersionedTable
from wardcast.streaming.sources import StreamingJob


class StreamingIngestJob(StreamingJob):
    """Appends each accepted file's valid rows to ``rows`` exactly once and stores per-file results in ``verdicts``.

    All of a file's records must arrive in the same micro-batch. Files that are already loaded are skipped if
    redelivered; rejected files can be corrected and resubmitted.
    """

    def __init__(
        self, records_df: DataFrame, target_dir: str, table: str = "chartevents"
    ) -> None:
        super().__init__(
            records_df.filter(col("table_name") == table), f"{target_dir}/{table}"
        )
        self.table = table
        self.rows = VersionedTable(records_df.sparkSession, self.folder)
        self.verdicts = UpsertTable(
            records_df.sparkSession, f"{self.folder}_files", "file_name"
        )
        self.rows.create_if_missing(parse_valid_rows(records_df, table).schema)
        self.verdicts.create_if_missing(
            build_validation_report(records_df, {table: self.rows.read()}).schema
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Ingest a micro-batch. Files are validated before any write, so the table holds the only copy of their rows.

        Validation results are committed last, so a replay validates the same files as the first attempt.
        """
        if self.verdicts.holds(batch_id):
            return
        prior_results_df = self.verdicts.read(
            checkpoint(batch_df.select("file_name").distinct())
        )
        loaded_files_df = broadcast_if_small(
            prior_results_df.filter(col("status") == LOADED).select("file_name")
        )
        new_records_df = batch_df.join(loaded_files_df, "file_name", "left_anti")
        valid_dfs = {self.table: parse_valid_rows(new_records_df, self.table)}
        validation = FileValidationResult(
            checkpoint(build_validation_report(new_records_df, valid_dfs)), valid_dfs
        )
        self.rows.append(validation.accepted_rows(self.table), batch_id)
        self.verdicts.upsert(validation.verdicts, batch_id)

    def report(self) -> DataFrame:
        """Return the validation result, stored row count and ``charttime`` range for each file of an event table."""
        rows_by_file = self.rows.read().groupBy("file_name")
        file_stats_df = rows_by_file.agg(
            count("*").alias("n_rows"),
            F.min("charttime").alias("first_charttime"),
            F.max("charttime").alias("last_charttime"),
        )
        validation_df = self.verdicts.read().select("file_name", "status", "n_bad")
        return validation_df.join(file_stats_df, "file_name", "left").fillna(
            {"n_rows": 0}
        )
