"""Build one feature row per stay from long-format aggregates and demographics.

The feature set depends on the data. ``candidate_features`` computes every feature defined by the concept
dictionaries and category levels, ``profile_features`` counts missing values, and ``build_matrix`` drops features
that exceed the missingness threshold. Features are stored in a single array column, which keeps query plans small
and allows arbitrary feature names.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, zeroifnull

from wardcast.config import FeatureRules
from wardcast.functions.arrays import array_take
from wardcast.functions.lengths import CLASS_THRESHOLDS, ClassEdges, los_class
from wardcast.functions.literals import array_literal, literal_table
from wardcast.functions.numeric import clip
from wardcast.operators.events import STAY_DAY_KEYS
from wardcast.operators.joins import union_labelled
from wardcast.operators.layout import (
    CATEGORY_COLUMNS,
    INTENSITY_FEATURES,
    MAX_FEATURES,
    STATISTIC_SUFFIXES,
    STAY_COLUMNS,
    Feature,
    FeatureLayout,
    candidate_layout,
    demographic_features,
)
from wardcast.runtime import collect_bounded, checkpoint
from wardcast.sources.concepts import EVENT_SOURCES, LABS, VITALS, EventSource

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureMatrix:
    """One row per stay with ``STAY_COLUMNS`` and a single-precision ``features`` array in layout order."""

    rows: DataFrame
    layout: FeatureLayout

    def select(self, features: Iterable[Feature]) -> FeatureMatrix:
        """Return a matrix with the same stays and only the given features."""
        layout = FeatureLayout(tuple(features))
        positions = {
            feature: position for position, feature in enumerate(self.layout.features)
        }
        selected = array_take(
            col("features"), [positions[feature] for feature in layout.features]
        )
        return FeatureMatrix(self.rows.withColumn("features", selected), layout)

    def without_labs(self) -> FeatureMatrix:
        """Return a matrix with the same stays and no lab features."""
        return self.select(
            feature for feature in self.layout.features if not feature.is_lab
        )

    def long(self) -> DataFrame:
        """Return one row per stay and feature, including null values."""
        return to_long_format(self.rows, self.layout, {"value": col("features")})

    def wide(self, leading_columns: Sequence[str] = STAY_COLUMNS) -> DataFrame:
        """Return ``leading_columns`` followed by one column per feature, named by the layout's ``column_names``."""
        columns = [
            f"features[{position}] AS `{name}`"
            for position, name in enumerate(self.layout.column_names)
        ]
        return self.rows.selectExpr(*leading_columns, *columns)


@dataclass(frozen=True)
class FeatureProfile:
    """Missing-value counts across the matrix's stays for every feature observed in the data."""

    n_stays: int
    n_missing: Mapping[Feature, int]
    rules: FeatureRules

    def keeps(self, feature: Feature) -> bool:
        """Return whether a feature is within its missingness threshold. Labs are drawn rarely, so theirs is higher."""
        threshold = (
            self.rules.max_missing_labs if feature.is_lab else self.rules.max_missing
        )
        return self.n_missing[feature] / self.n_stays <= threshold

    @property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(tuple(filter(self.keeps, self.n_missing)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its category, missing count and fraction, and whether it is kept."""
        rows = [
            (f.name, f.category, n, n / self.n_stays, self.keeps(f))
            for f, n in self.n_missing.items()
        ]
        schema = "feature string, category string, n_missing bigint, missing_fraction double, kept boolean"
        return literal_table(spark, rows, schema)


def to_long_format(
    df: DataFrame, layout: FeatureLayout, arrays: Mapping[str, Column]
) -> DataFrame:
    """Explode layout-ordered arrays to one row per ``feature``, with a column for each array."""
    fields = {"feature": array_literal(layout.names, "string"), **arrays}
    id_columns = [name for name in df.columns if name != "features"]
    return df.select(
        *id_columns,
        inline(arrays_zip(*[array.alias(name) for name, array in fields.items()])),
    )


def intensity_totals(source: EventSource) -> dict[str, Column]:
    """Return aggregate expressions that count a stay's measurements and concepts from one source.

    They apply to statistics labelled by ``source``, and are null if the source has no rows.
    """
    totals = [
        F.expr(f"sum({operand}) FILTER (WHERE source = '{source.name}')")
        for operand in ("n", "1")
    ]
    return dict(zip(INTENSITY_FEATURES, totals))


def value_counts() -> list[Column]:
    """Return columns with a record's measurement count per source, defaulting to 0."""
    return [
        zeroifnull(f"{s.name}_n_measurements_total").alias(f"n_{s.name}_values")
        for s in EVENT_SOURCES
    ]


def stay_measurements(
    aggregates: DataFrame, keys: Sequence[str] = ("icustay_id",)
) -> DataFrame:
    """Group aggregates labelled by ``source`` into one row per stay, or per finer grain given by ``keys``.

    Each source contributes two intensity totals and a concept-to-statistics map, bounded by its dictionary size.
    The input is already aggregated, so map-side aggregation would not shrink it. It is therefore repartitioned
    before ``collect_list``.
    """
    entry = f"struct(concept, struct({', '.join(STATISTIC_SUFFIXES.values())}))"
    agg_exprs = []
    for source in EVENT_SOURCES:
        entries = f"collect_list({entry}) FILTER (WHERE source = '{source.name}')"
        agg_exprs.append(F.expr(f"map_from_entries({entries}) AS {source.name}"))
        agg_exprs += [
            total.alias(f"{source.name}_{name}")
            for name, total in intensity_totals(source).items()
        ]
    return aggregates.repartition(*keys).groupBy(*keys).agg(*agg_exprs)


def pivot_measurements(aggregates: DataFrame, features: Iterable[Feature]) -> DataFrame:
    """Pivot to one row per measured stay and one column per statistic, intensity or flag feature.

    No features are dropped or downcast.
    """
    layout = FeatureLayout(tuple(features))
    blocks = {f"block_{index}": block for index, block in enumerate(layout.blocks())}
    value_exprs = [
        f"{name}[{offset}]"
        for name, block in blocks.items()
        for offset in range(len(block.items))
    ]
    return (
        stay_measurements(aggregates)
        .withColumns({name: F.expr(block.sql()) for name, block in blocks.items()})
        .selectExpr(
            "icustay_id",
            *[
                f"{expr} AS `{name}`"
                for expr, name in zip(value_exprs, layout.column_names)
            ],
        )
    )


def category_levels(demographics: DataFrame) -> dict[str, list[str]]:
    """Return the distinct non-null values of each categorical column, in code point order."""
    pairs_df = (
        demographics.unpivot([], list(CATEGORY_COLUMNS), "origin", "level")
        .dropna()
        .distinct()
    )
    sorted_pairs = sorted(collect_bounded(pairs_df, MAX_FEATURES, "category levels"))
    return {
        column: [level for origin, level in sorted_pairs if origin == column]
        for column in CATEGORY_COLUMNS
    }


def _cap_age(demographics: DataFrame, config: FeatureRules) -> DataFrame:
    return demographics.withColumn(
        "age_years", clip(col("age_years"), upper=config.age_cap)
    )


def encode_demographics(
    demographics: DataFrame, config: FeatureRules = FeatureRules()
) -> DataFrame:
    """Encode only the demographic features, as ``(icustay_id, feature, value)`` rows in double precision."""
    layout = FeatureLayout(tuple(demographic_features(category_levels(demographics))))
    encoded = _cap_age(demographics, config).select(
        "icustay_id", layout.values("double").alias("features")
    )
    return to_long_format(encoded, layout, {"value": col("features")})


def stay_records(
    aggregates: DataFrame,
    demographics: DataFrame,
    config: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Return each measured stay's measurements and demographics as of the end of its window.

    A record is ``complete`` if the stay has demographics and at least one vital sign. Labs are optional, so that
    matrices with and without them contain the same stays.
    """
    records = stay_measurements(aggregates).join(
        _cap_age(demographics, config), "icustay_id", "left"
    )
    return records.withColumn(
        "complete", F.expr(f"subject_id IS NOT NULL AND size({VITALS.name}) > 0")
    )


def daily_records(
    days: DataFrame,
    aggregates: DataFrame,
    demographics: DataFrame,
    config: FeatureRules,
) -> DataFrame:
    """Join measurements and demographics to each stay-day in ``days``. Days without events are retained."""
    daily_measurements = days.join(
        stay_measurements(aggregates, STAY_DAY_KEYS), list(STAY_DAY_KEYS), "left"
    )
    return daily_measurements.join(_cap_age(demographics, config), "icustay_id")


def candidate_features(
    cohort: DataFrame,
    aggregates: DataFrame,
    demographics: DataFrame,
    concepts: Mapping[EventSource, Collection[str]],
    config: FeatureRules = FeatureRules(),
    thresholds: ClassEdges = CLASS_THRESHOLDS,
) -> FeatureMatrix:
    """Compute all candidate features and the ``complete`` flag for every measured stay.

    Targets are joined after the features are computed, to prevent leakage of information known only at discharge.
    """
    layout = candidate_layout(concepts, category_levels(demographics), config)
    records = stay_records(aggregates, demographics, config).withColumn(
        "features", layout.values()
    )
    targets = cohort.select(
        "icustay_id",
        "los_icu_days",
        los_class("los_icu_days", thresholds).alias("los_class"),
    )
    return FeatureMatrix(
        records.join(targets, "icustay_id").select(
            *STAY_COLUMNS, "features", "complete"
        ),
        layout,
    )


def profile_features(
    candidates: FeatureMatrix, config: FeatureRules = FeatureRules()
) -> FeatureProfile:
    """Count missing values per candidate feature across complete stays, omitting concepts not seen in any stay."""
    counts = sorted(
        candidates.rows.selectExpr(
            "complete", "posexplode(features) AS (position, value)"
        )
        .groupBy("position")
        .agg(
            F.expr("count(value) AS n_values"),
            F.expr("count_if(value != 0) AS n_set"),
            F.expr("count_if(complete) AS n_stays"),
            F.expr("count_if(complete AND value IS NULL) AS n_missing"),
        )
        .collect()
    )
    if not counts or not counts[0].n_stays:
        return FeatureProfile(0, {}, config)
    counts_by_feature = dict(zip(candidates.layout.features, counts))
    n_observed = {
        f: row.n_set if f.is_flag else row.n_values
        for f, row in counts_by_feature.items()
    }
    observed_items = {
        (f.origin, f.item) for f, n in n_observed.items() if n or f.is_demographic
    }
    n_missing = {
        f: row.n_missing
        for f, row in counts_by_feature.items()
        if (f.origin, f.item) in observed_items
    }
    return FeatureProfile(counts[0].n_stays, n_missing, config)


def build_matrix(
    candidates: FeatureMatrix, config: FeatureRules = FeatureRules()
) -> FeatureMatrix:
    """Build the checkpointed model matrix from complete stays. Sparse features are dropped; nulls are not imputed."""
    matrix = FeatureMatrix(checkpoint(candidates.rows), candidates.layout)
    profile = profile_features(matrix, config)
    logger.info(
        "matrix of %d stays keeps %d of %d features",
        profile.n_stays,
        len(profile.layout),
        len(matrix.layout),
    )
    return FeatureMatrix(
        matrix.rows.filter("complete").drop("complete"), matrix.layout
    ).select(profile.layout.features)


def assert_same_stays(left: DataFrame, right: DataFrame) -> None:
    """Raise ``ValueError`` unless every stay has the same row count in both DataFrames."""
    deltas = left.selectExpr("icustay_id", "1 AS surplus").union(
        right.selectExpr("icustay_id", "-1")
    )
    n_unmatched = (
        deltas.groupBy("icustay_id")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .count()
    )
    if n_unmatched:
        raise ValueError(f"{n_unmatched} stays are not equally in both matrices")


def category_counts(spark: SparkSession, layout: FeatureLayout) -> DataFrame:
    """Count features per category for the matrices with and without labs."""
    features = layout.to_table(spark)
    matrices = {
        "with_labs": features,
        "no_labs": features.filter(col("origin") != LABS.name),
    }
    return (
        union_labelled("matrix", matrices)
        .groupBy("matrix", "category")
        .agg(count("*").alias("n_features"))
        .withColumn(
            "share",
            col("n_features") / F.sum("n_features").over(Window.partitionBy("matrix")),
        )
    )
