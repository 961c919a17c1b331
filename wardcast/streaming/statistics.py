"""A merge-on-read statistics table, updated incrementally from batches of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from wardcast.operators.aggregates import STAY_CONCEPT_KEYS, merge_statistics
from wardcast.sources.store import MergeOnReadTable


class StatisticsTable(MergeOnReadTable):
    """Stores per-batch statistics and merges them on read into one row per ``keys``, including any ``extra_aggs``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *extra_aggs: Column,
        keys: Sequence[str] = STAY_CONCEPT_KEYS,
    ) -> None:
        super().__init__(spark, path, keys[0])
        self.extra = extra_aggs
        self.keys = keys

    def _combine(self, rows: DataFrame) -> DataFrame:
        return merge_statistics(rows, *self.extra, keys=self.keys)
