"""Feature definitions, names and ordering within a feature matrix."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import astuple, dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr

from wardcast.config import FeatureRules
from wardcast.functions.literals import literal_table, sql_array
from wardcast.sources.concepts import LABS, VITALS, EventSource

MAX_FEATURES = 20_000

# Categorical columns to one-hot encode, with one feature per observed value.
CATEGORY_COLUMNS = ("admission_type", "first_careunit", "insurance")

# Maps each statistic's feature name suffix to its aggregate column.
STATISTIC_SUFFIXES = {
    "mean": "mean",
    "min": "min",
    "max": "max",
    "std": "std",
    "count": "n",
}
INTENSITY_FEATURES = ("n_measurements_total", "n_concepts_observed")
FLAG_SUFFIX = "_measured"

# Identifier and target columns stored alongside the features.
STAY_COLUMNS = ("icustay_id", "subject_id", "los_icu_days", "los_class")

FEATURE_FIELDS = (
    "feature string, category string, origin string, item string, measure string"
)


@dataclass(frozen=True)
class Feature:
    """A model input, computed as a ``measure`` of one ``item`` in a stay record's ``origin`` column.

    ``item`` is a concept or a category level, or empty if the measure applies to the whole column.
    """

    name: str
    category: str
    origin: str
    item: str
    measure: str

    @property
    def is_lab(self) -> bool:
        return self.origin == LABS.name

    @property
    def is_demographic(self) -> bool:
        return self.category == "demographic"

    @property
    def is_flag(self) -> bool:
        return self.measure == "measured"

    @property
    def is_continuous(self) -> bool:
        """Whether reports treat the feature as continuous. Inferred from the name, since readers see only that."""
        return self.name == "age_years" or self.name.endswith(
            ("_mean", "_min", "_max", "_std")
        )


class FeatureBlock(NamedTuple):
    """A group of features that apply the same measure to several items.

    Each block is a single expression, so query plans do not grow with the number of concepts and levels.
    """

    origin: str
    measure: str
    items: list[str]

    def sql(self) -> str:
        """Return SQL for the block's value array over a stay record. Spark reuses one lookup for all statistics."""
        items = sql_array(self.items, "string")
        match self.measure:
            case "value":
                return f"array({self.origin})"
            case "equals":
                return f"transform({items}, item -> int({self.origin} <=> item))"
            case "measured":
                return (
                    f"transform({items}, item -> int({self.origin}[item] IS NOT NULL))"
                )
            case total if total in INTENSITY_FEATURES:
                return f"array({self.origin}_{total})"
            case statistic:
                return f"transform({items}, item -> {self.origin}[item]).{statistic}"


@dataclass(frozen=True)
class FeatureLayout:
    """The ordered features of a matrix."""

    features: tuple[Feature, ...]

    def __post_init__(self) -> None:
        if len(self.features) > MAX_FEATURES:
            raise ValueError(
                f"a matrix may have at most {MAX_FEATURES} features, not {len(self.features)}"
            )

    def __len__(self) -> int:
        return len(self.features)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def column_names(self) -> list[str]:
        """Feature names sanitised for any table format. Collisions, including case-only ones, get a position suffix."""
        sanitised = [
            re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_") for name in self.names
        ]
        name_counts = Counter([*sanitised, *STAY_COLUMNS])
        return [
            name if name_counts[name] == 1 else f"{name}__{position}"
            for position, name in enumerate(sanitised)
        ]

    def positions(self, labs: bool = True) -> tuple[int, ...]:
        """Return the feature positions, excluding lab features if ``labs`` is false."""
        return tuple(
            position
            for position, feature in enumerate(self.features)
            if labs or not feature.is_lab
        )

    def blocks(self) -> list[FeatureBlock]:
        """Group consecutive features with the same origin and measure into blocks."""
        runs = groupby(
            self.features, key=lambda feature: (feature.origin, feature.measure)
        )
        return [
            FeatureBlock(origin, measure, [feature.item for feature in run])
            for (origin, measure), run in runs
        ]

    def values(self, element_type: str = "float") -> Column:
        """Return the expression that builds the feature array from a stay record. Missing values remain null."""
        arrays = [block.sql() for block in self.blocks()] or ["array()"]
        return concat(
            *[expr(f"CAST({array} AS array<{element_type}>)") for array in arrays]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with its position and its column name in the wide matrix."""
        rows = [
            (i, *astuple(f), column)
            for i, (f, column) in enumerate(zip(self.features, self.column_names))
        ]
        return literal_table(
            spark, rows, f"position int, {FEATURE_FIELDS}, column_name string"
        )


def statistic_features(
    source: EventSource,
    concepts: Collection[str],
    statistics: Iterable[str] = FeatureRules.statistics,
) -> list[Feature]:
    """Return one feature per statistic and concept, ordered by statistic and then by concept."""
    prefix, name = source.feature_prefix, source.name
    return [
        Feature(
            f"{prefix}{concept}_{suffix}",
            f"{name}_statistic",
            name,
            concept,
            STATISTIC_SUFFIXES[suffix],
        )
        for suffix in statistics
        for concept in concepts
    ]


def intensity_features(source: EventSource) -> list[Feature]:
    """Return the features for a stay's measurement count and distinct concept count from one source."""
    prefix, name = source.feature_prefix, source.name
    return [
        Feature(f"{prefix}{total}", f"{name}_intensity", name, "", total)
        for total in INTENSITY_FEATURES
    ]


def flag_features(source: EventSource, concepts: Iterable[str]) -> list[Feature]:
    """Return indicators of whether each concept was measured. Ordering a test itself signals clinical concern."""
    prefix, name = source.feature_prefix, source.name
    return [
        Feature(f"{prefix}{c}{FLAG_SUFFIX}", f"{name}_missingness", name, c, "measured")
        for c in concepts
    ]


def demographic_features(levels: Mapping[str, Iterable[str]]) -> list[Feature]:
    """Return the age and sex features and a one-hot indicator for each level of each categorical column."""
    return [
        Feature("age_years", "demographic", "age_years", "", "value"),
        Feature("is_male", "demographic", "gender", "M", "equals"),
        *[
            Feature(f"{column}_{level}", "demographic", column, level, "equals")
            for column, values in levels.items()
            for level in values
        ],
    ]


def candidate_layout(
    concepts: Mapping[EventSource, Collection[str]],
    levels: Mapping[str, Iterable[str]],
    config: FeatureRules,
) -> FeatureLayout:
    """Build the layout of all candidate features, in order: vitals, demographics, labs and measured flags."""

    def source_features(source: EventSource) -> list[Feature]:
        return [
            *statistic_features(source, concepts.get(source, ()), config.statistics),
            *intensity_features(source),
        ]

    flag_concepts = concepts if config.measured_flags else {}
    flags = [
        flag
        for source, names in flag_concepts.items()
        for flag in flag_features(source, names)
    ]
    return FeatureLayout(
        (
            *source_features(VITALS),
            *demographic_features(levels),
            *source_features(LABS),
            *flags,
        )
    )
