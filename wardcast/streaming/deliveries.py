"""Incrementally update first-day vital sign statistics from named event deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardcast.operators.aggregates import concept_statistics
from wardcast.operators.events import window_events
from wardcast.sources.concepts import VITALS, ConceptMap, EventSource
from wardcast.sources.store import BatchId
from wardcast.streaming.statistics import StatisticsTable

_COLUMNS = """
    icustay_id bigint, concept string, n bigint, mean double, min double, max double, std double, n_deliveries bigint"""


class IncrementalStatistics:
    """Persisted statistics per stay and concept. ``n_deliveries`` counts the deliveries that contributed to a row."""

    def __init__(
        self,
        path: str,
        stays_df: DataFrame,
        concepts: ConceptMap,
        source: EventSource = VITALS,
        hours: int = 24,
    ) -> None:
        self.table = StatisticsTable(
            stays_df.sparkSession, path, F.sum("n_deliveries").alias("n_deliveries")
        )
        self.table.create_if_missing(StructType.fromDDL(_COLUMNS))
        self.stays = stays_df
        self.concepts = concepts
        self.source = source
        self.hours = hours

    def merge(self, delivery_name: str, events_df: DataFrame) -> bool:
        """Merge a delivery without rereading earlier events. Return False if ``delivery_name`` was already merged.

        Deliveries may arrive in any order and can all be safely replayed after a failure.
        """
        if self.table.holds(BatchId(delivery_name)):
            return False
        in_window_df = window_events(
            events_df, self.stays, self.source, self.concepts, self.hours
        )
        updates_df = concept_statistics(
            in_window_df, lit(1).cast("long").alias("n_deliveries")
        )
        return self.table.append(updates_df, BatchId(delivery_name))
