"""Streaming jobs that maintain first-day statistics and the per-stay summaries derived from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardcast.config import StudyConfig
from wardcast.operators.aggregates import concept_statistics
from wardcast.operators.cohort import demographics, filter_eligible_stays, started_stays
from wardcast.operators.events import join_windows, plausible_events
from wardcast.operators.features import intensity_totals
from wardcast.operators.joins import union_all, union_labelled
from wardcast.plans.scoring import Scorer
from wardcast.runtime import broadcast_if_small, checkpoint
from wardcast.sources.catalog import Catalog
from wardcast.sources.concepts import EVENT_SOURCES, EventSource
from wardcast.sources.store import BatchId, UpsertTable
from wardcast.streaming.sources import (
    StreamingJob,
    assert_append_only,
    read_table_stream,
)
from wardcast.streaming.statistics import StatisticsTable

_KEYS = ("icustay_id", "source", "concept")
_LATEST_EVENT = "last_charttime"

# Filters ``icustays`` to the stays that the job tracks.
StaySelector = Callable[[DataFrame], DataFrame]
# Takes the full statistics for a set of stays and a DataFrame of their IDs, and returns one row per stay.
StaySummariser = Callable[[DataFrame, DataFrame], DataFrame]


class StreamingStatisticsJob(StreamingJob):
    """Maintains ``statistics`` per stay, source and concept, and optionally a per-stay summary in ``stays``.

    The stream only cleans events. They are joined to stays per micro-batch, so skewed keys are split as in any
    batch join and each batch sees the current stays. Summaries are recomputed only for stays the batch affects.
    """

    def __init__(
        self,
        catalog: Catalog,
        output_dir: str,
        sources: Sequence[EventSource],
        stay_selector: StaySelector,
        hours: int,
        files_per_batch: int | None = None,
        summariser: StaySummariser | None = None,
    ) -> None:
        def read_events(source: EventSource) -> DataFrame:
            events_df = read_table_stream(catalog, source.events_table, files_per_batch)
            clean_df = plausible_events(events_df, source, catalog.concepts(source))
            return clean_df.select(
                col(source.stay_key).alias("stay_key"),
                "concept",
                "charttime",
                "valuenum",
            )

        super().__init__(
            union_labelled(
                "source", {source.name: read_events(source) for source in sources}
            ),
            output_dir,
        )
        assert_append_only(
            catalog, [source.events_table for source in sources], output_dir
        )
        self.catalog = catalog
        self.sources = sources
        self.choose = stay_selector
        self.hours = hours
        self.summarise = summariser
        max_charttime = F.max(_LATEST_EVENT).alias(_LATEST_EVENT)
        self.statistics = StatisticsTable(
            catalog.spark, f"{output_dir}/statistics", max_charttime, keys=_KEYS
        )
        self.stays = UpsertTable(catalog.spark, f"{output_dir}/stays", "icustay_id")
        self.statistics.create_if_missing(
            _aggregate_events(
                self.stream.withColumnRenamed("stay_key", "icustay_id")
            ).schema
        )
        if summariser and not self.stays.exists():
            stats_df = self.statistics.read()
            self.stays.create_if_missing(
                summariser(stats_df, stats_df.select("icustay_id")).schema
            )

    def counted_events(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's events that fall within a selected stay's observation window."""
        stays_df = self.choose(self.catalog["icustays"])

        def join_to_stays(source: EventSource) -> DataFrame:
            events_df = batch_df.filter(col("source") == source.name).withColumnRenamed(
                "stay_key", source.stay_key
            )
            windows_df = stays_df.select(
                *dict.fromkeys(("icustay_id", source.stay_key, "intime"))
            )
            joined_df = join_windows(
                events_df, windows_df, source, self.hours, raw=events_df, hashed=True
            )
            return joined_df.select(*_KEYS, "charttime", "valuenum")

        return union_all(map(join_to_stays, self.sources))

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Process a micro-batch. Each table tracks its own batch IDs, so a failure between writes loses no data."""
        updates_df = _aggregate_events(
            self.counted_events(
                checkpoint(batch_df) if len(self.sources) > 1 else batch_df
            )
        )
        updates_df = checkpoint(updates_df) if self.summarise else updates_df
        self.statistics.append(updates_df, batch_id)
        if self.summarise and not self.stays.holds(batch_id):
            updated_ids_df = checkpoint(updates_df.select("icustay_id").distinct())
            self.stays.upsert(
                self.summarise(self.statistics.read(updated_ids_df), updated_ids_df),
                batch_id,
            )


def _aggregate_events(events_df: DataFrame) -> DataFrame:
    return concept_statistics(
        events_df, F.max("charttime").alias(_LATEST_EVENT), keys=_KEYS
    )


def live_aggregates(
    catalog: Catalog,
    output_dir: str,
    sources: Sequence[EventSource] = EVENT_SOURCES,
    config: StudyConfig = StudyConfig(),
    files_per_batch: int | None = None,
) -> StreamingStatisticsJob:
    """Build a job that maintains observation window statistics for the cohort."""

    def select_cohort(stays_df: DataFrame) -> DataFrame:
        return filter_eligible_stays(stays_df, config.cohort)

    return StreamingStatisticsJob(
        catalog,
        output_dir,
        sources,
        select_cohort,
        config.window_hours,
        files_per_batch,
    )


def live_intensity(
    catalog: Catalog,
    output_dir: str,
    hours: int = StudyConfig.window_hours,
    files_per_batch: int | None = None,
) -> StreamingStatisticsJob:
    """Build a job that maintains the measurement count, concept count and latest event time for each started stay."""

    def compute_intensity(stats_df: DataFrame, updated_ids_df: DataFrame) -> DataFrame:
        totals = [
            total.alias(f"{source.feature_prefix}{name}")
            for source in EVENT_SOURCES
            for name, total in intensity_totals(source).items()
        ]
        return stats_df.groupBy("icustay_id").agg(
            *totals, F.max(_LATEST_EVENT).alias(_LATEST_EVENT)
        )

    return StreamingStatisticsJob(
        catalog,
        output_dir,
        EVENT_SOURCES,
        started_stays,
        hours,
        files_per_batch,
        compute_intensity,
    )


def build_prediction_job(
    catalog: Catalog,
    output_dir: str,
    scorer: Scorer,
    files_per_batch: int | None = None,
) -> StreamingStatisticsJob:
    """Build a job that updates a fixed model's prediction for each started stay with demographics and a vital sign."""

    def score_stays(stats_df: DataFrame, updated_ids_df: DataFrame) -> DataFrame:
        stays_df = started_stays(catalog["icustays"]).join(
            broadcast_if_small(updated_ids_df), "icustay_id", "left_semi"
        )
        demographics_df = demographics(
            stays_df, catalog["admissions"], catalog["patients"]
        )
        return scorer.score_aggregates(stats_df, demographics_df).drop("subject_id")

    hours = scorer.window_hours
    return StreamingStatisticsJob(
        catalog,
        output_dir,
        EVENT_SOURCES,
        started_stays,
        hours,
        files_per_batch,
        score_stays,
    )
