"""Jobs that write and profile the feature matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardcast.functions.lengths import CLASS_NAMES
from wardcast.functions.literals import literal_table
from wardcast.operators.describe import approximate_medians, box_statistics
from wardcast.operators.features import FeatureMatrix
from wardcast.operators.joins import union_all
from wardcast.operators.layout import MAX_FEATURES
from wardcast.runtime import collect_bounded
from wardcast.sources.reports import Reports

TOP_DISTRIBUTIONS = 9
# At 128 sketch groups in a task, Spark falls back from hash to sort-based aggregation and sorts all its rows.
SKETCHES_PER_SCAN = 120


def write_matrix(matrix: FeatureMatrix, reports: Reports, name: str = "matrix") -> None:
    """Write the matrix in wide format, along with its ordered feature-to-column mapping."""
    reports.write_all(
        **{
            name: matrix.wide(),
            f"{name}_features": matrix.layout.to_table(reports.spark),
        }
    )


def sketched_medians(matrix: FeatureMatrix) -> DataFrame:
    """Compute each feature's approximate median and exact counts, minimum and maximum."""
    features = matrix.layout.features
    batches = [
        features[start : start + SKETCHES_PER_SCAN]
        for start in range(0, len(features), SKETCHES_PER_SCAN)
    ]
    return union_all(
        approximate_medians(matrix.select(batch).long(), ["feature"], "value")
        for batch in batches or [()]
    )


def class_distributions(
    matrix: FeatureMatrix, names: Sequence[str] | None = None
) -> DataFrame:
    """Compute box plot statistics per LOS class for the named features (default: all continuous features)."""
    selected = [
        f
        for f in matrix.layout.features
        if (f.is_continuous if names is None else f.name in names)
    ]
    values = matrix.select(selected).long()
    return box_statistics(
        values,
        ["feature", "los_class"],
        "value",
        max_groups=len(selected) * len(CLASS_NAMES),
    )


def top_distributions(
    matrix: FeatureMatrix, importances: DataFrame, top_n: int = TOP_DISTRIBUTIONS
) -> DataFrame:
    """Compute ``class_distributions`` for the ``top_n`` most important continuous features, including empty classes."""
    continuous = {
        feature.name for feature in matrix.layout.features if feature.is_continuous
    }
    ranked = sorted(
        collect_bounded(importances.select("rank", "feature"), MAX_FEATURES, "features")
    )
    names = [name for _, name in ranked if name in continuous][:top_n]
    rows = [
        (position, los_class, name)
        for position, name in enumerate(names, start=1)
        for los_class in CLASS_NAMES
    ]
    grid = literal_table(
        importances.sparkSession, rows, "position int, los_class string, feature string"
    )
    box_stats = class_distributions(matrix, names)
    joined = grid.join(box_stats, ["feature", "los_class"], "left").fillna({"n": 0})
    return joined.select(*grid.columns, *box_stats.drop("feature", "los_class").columns)
