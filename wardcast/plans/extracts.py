"""The four base tables for every analysis: cohort, demographics, vital aggregates and lab aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wardcast.config import StudyConfig
from wardcast.operators.aggregates import concept_statistics
from wardcast.operators.cohort import (
    COHORT_COLUMNS,
    demographics,
    filter_eligible_stays,
)
from wardcast.operators.events import window_events
from wardcast.operators.features import FeatureMatrix, candidate_features
from wardcast.operators.joins import union_labelled
from wardcast.runtime import run_concurrently
from wardcast.sources.cache import ResultCache
from wardcast.sources.catalog import Catalog
from wardcast.sources.concepts import EVENT_SOURCES, LABS, VITALS, EventSource

COHORT_TAG, DEMOGRAPHICS_TAG = "cohort", "demo"
AGGREGATE_TAGS = {VITALS: "agg", LABS: "lab_agg"}


class Extracts:
    """Builds and optionally caches the extracts for one cohort definition.

    Without a cache, each extract is a lazy plan over the source tables. With a cache, each is persisted on
    first use and reused, including across runs, until a change to its settings or source files invalidates
    it. ``reused`` records which extracts were cache hits.
    """

    def __init__(
        self,
        catalog: Catalog,
        config: StudyConfig = StudyConfig(),
        cache: ResultCache | None = None,
    ) -> None:
        self.catalog = catalog
        self.config = config
        self.cache = cache if config.use_cache else None
        self.sources = EVENT_SOURCES if config.include_labs else (VITALS,)
        self.reused: dict[str, bool] = {}
        self._tables: dict[str, DataFrame] = {}

    def stays(self) -> DataFrame:
        """Return the ``icustays`` rows eligible for the cohort, with the target column."""
        return filter_eligible_stays(self.catalog["icustays"], self.config.cohort)

    def cohort(self) -> DataFrame:
        """Return one row per cohort stay."""
        return self._extract(
            COHORT_TAG, [], lambda: self.stays().select(*COHORT_COLUMNS)
        )

    def demographics(self) -> DataFrame:
        """Return one row per cohort stay with matching admission and patient records."""
        input_tables = ["admissions", "patients"]
        return self._extract(
            DEMOGRAPHICS_TAG,
            input_tables,
            lambda: demographics(
                self.stays(), *[self.catalog[name] for name in input_tables]
            ),
        )

    def events(self, source: EventSource, hours: int | None = None) -> DataFrame:
        """Return the cohort's cleaned events within ``hours`` (default: the study window). Never cached."""
        events = self.catalog[source.events_table]
        concepts = self.catalog.concepts(source)
        return window_events(
            events, self.stays(), source, concepts, hours or self.config.window_hours
        )

    def aggregates(self, source: EventSource) -> DataFrame:
        """Return one row of statistics per cohort stay and concept measured in the study window."""
        return self._extract(
            AGGREGATE_TAGS[source],
            [source.events_table, source.concepts_table],
            lambda: concept_statistics(self.events(source)),
            window_hours=self.config.window_hours,
        )

    def aggregates_by_source(self) -> dict[EventSource, DataFrame]:
        """Return the aggregates for each event source in the study."""
        return {source: self.aggregates(source) for source in self.sources}

    def labelled_aggregates(self) -> DataFrame:
        """Union the aggregates of all sources, labelled by a ``source`` column."""
        return union_labelled(
            "source", {source.name: self.aggregates(source) for source in self.sources}
        )

    def load(self) -> dict[str, DataFrame]:
        """Return all extracts keyed by tag, computing uncached ones concurrently."""
        jobs: dict[str, Callable[[], DataFrame]] = {
            COHORT_TAG: self.cohort,
            DEMOGRAPHICS_TAG: self.demographics,
        }
        jobs |= {
            AGGREGATE_TAGS[source]: lambda source=source: self.aggregates(source)
            for source in self.sources
        }
        return dict(
            zip(
                jobs,
                run_concurrently(self.catalog.spark, lambda job: job(), jobs.values()),
            )
        )

    def candidates(self) -> FeatureMatrix:
        """Build the matrix of all candidate features for cohort stays with measurements."""
        concepts = {
            source: self.catalog.concepts(source).names for source in self.sources
        }
        tables = (self.cohort(), self.labelled_aggregates(), self.demographics())
        return candidate_features(
            *tables, concepts, self.config.features, self.config.class_edges
        )

    def matrix_stays(self) -> DataFrame:
        """Return the cohort stays a feature matrix would contain, without building it or reading labs."""
        with_demographics = self.cohort().join(
            self.demographics().select("icustay_id"), "icustay_id", "left_semi"
        )
        return with_demographics.join(
            self.aggregates(VITALS).select("icustay_id").distinct(),
            "icustay_id",
            "left_semi",
        )

    def overview(self) -> DataFrame:
        """Summarise data coverage per cohort stay: a demographics flag, and concept and value counts per source."""
        demographics_flags = self.demographics().select(
            "icustay_id", lit(True).alias("has_demographics")
        )
        overview = (
            self.cohort().drop("intime").join(demographics_flags, "icustay_id", "left")
        )
        for source in self.sources:
            counts = [
                count("*").alias(f"n_{source.name}_concepts"),
                F.sum("n").alias(f"n_{source.name}_values"),
            ]
            overview = overview.join(
                self.aggregates(source).groupBy("icustay_id").agg(*counts),
                "icustay_id",
                "left",
            )
        return overview.fillna(False).fillna(0)

    def _extract(
        self,
        tag: str,
        input_tables: Sequence[str],
        compute: Callable[[], DataFrame],
        **settings: int,
    ) -> DataFrame:
        if tag in self._tables:
            return self._tables[tag]
        if self.cache is None:
            self._tables[tag] = compute()
        else:
            cache_key = {
                **asdict(self.config.cohort),
                **settings,
                "files": self.catalog.fingerprint("icustays", *input_tables),
            }
            self._tables[tag], self.reused[tag] = self.cache.fetch(
                tag, cache_key, compute
            )
        return self._tables[tag]
