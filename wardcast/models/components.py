"""Standardised feature vectors for ICU stays and their principal component analysis (PCA)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit

from wardcast.functions.literals import literal_table
from wardcast.models.arrays import from_matrix, to_matrix
from wardcast.operators.features import FeatureMatrix
from wardcast.operators.layout import FeatureLayout
from wardcast.operators.preprocess import fit_scaling
from wardcast.runtime import checkpoint

N_COMPONENTS = 50
PLOT_COLUMNS = ("pc1", "pc2")

# Tolerances for treating a variance ratio as rounding noise and two loadings as tied.
VARIANCE_TOLERANCE = 1e-12
LOADING_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Points:
    """Feature matrix rows with a ``point`` column of median-imputed, standardised features.

    Only the features at ``positions`` are included. Constant features standardise to 0 and do not affect distances.
    """

    rows: DataFrame
    count: int
    layout: FeatureLayout
    positions: tuple[int, ...]

    @classmethod
    def of(cls, matrix: FeatureMatrix) -> Points:
        """Standardise a feature matrix over all its stays and checkpoint the result."""
        scaling = fit_scaling(matrix.rows)
        positions = scaling.varying(matrix.layout.positions())
        points_df = matrix.rows.withColumn(
            "point", scaling.standardised(positions)
        ).drop("features")
        return cls(checkpoint(points_df), scaling.n_rows, matrix.layout, positions)

    def vectors(self) -> DataFrame:
        """Add ``point`` as an MLlib ``features`` vector, using [0.0] if empty because MLlib rejects empty vectors."""
        point = col("point") if self.positions else array(lit(0.0))
        return self.rows.withColumn("features", array_to_vector(point))


@dataclass(frozen=True)
class PrincipalComponents:
    """Explained variance ratios of the top components, and directions of the first two with non-zero variance."""

    points: Points
    ratios: tuple[float | None, ...]
    directions: tuple[np.ndarray, ...]

    def variance(self) -> DataFrame:
        """Return the explained variance ratio and cumulative ratio for each component."""
        cumulative = np.minimum(
            np.cumsum([ratio or 0.0 for ratio in self.ratios]), 1.0
        ).tolist()
        rows = [
            (i + 1, ratio, None if ratio is None else cumulative[i])
            for i, ratio in enumerate(self.ratios)
        ]
        schema = "component int, variance_ratio double, cumulative_ratio double"
        return literal_table(self.points.rows.sparkSession, rows, schema)

    def loadings(self) -> DataFrame:
        """Return each feature's loadings on the first two components."""
        weights = [
            dict(zip(self.points.positions, direction.tolist()))
            for direction in self.directions
        ]
        null_padding = [None] * (len(PLOT_COLUMNS) - len(weights))
        rows = [
            (name, *[weight.get(position, 0.0) for weight in weights], *null_padding)
            for position, name in enumerate(self.points.layout.names)
        ]
        return literal_table(
            self.points.rows.sparkSession,
            rows,
            "feature string, pc1 double, pc2 double",
        )

    def coordinates(self) -> dict[str, Column]:
        """Return column expressions that project ``point`` onto the first two components."""
        axes = np.transpose(self.directions)

        def project(points: pa.Array) -> pa.Array:
            return from_matrix(to_matrix(points, np.float64) @ axes)

        projection = arrow_udf(project, "array<double>")("point")
        scores = [projection[i] for i in range(len(self.directions))]
        return dict.fromkeys(PLOT_COLUMNS, lit(None).cast("double")) | dict(
            zip(PLOT_COLUMNS, scores)
        )


def principal_axes(vectors_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances (descending) and principal axes (as columns) of standardised ``features``.

    MLlib computes the correlation matrix on the cluster. Its ``PCA`` is avoided because the Java
    LAPACK fallback can fail to converge when several fits run concurrently.
    """
    (correlations,) = Correlation.corr(vectors_df, "features").first()
    variances, axes = np.linalg.eigh(correlations.toArray())
    return np.maximum(variances[::-1], 0.0), axes[:, ::-1]


def fit_components(
    points: Points, n_components: int = N_COMPONENTS
) -> PrincipalComponents:
    """Fit the top principal components, capped at the number of features and the number of stays."""
    n_components = min(n_components, len(points.layout), points.count)
    if not points.positions:
        return PrincipalComponents(points, (None,) * n_components, ())
    variances, axes = principal_axes(points.vectors())
    ratios = (variances / variances.sum())[:n_components].tolist()
    names = [points.layout.names[position] for position in points.positions]
    directions = [
        _normalize_sign(axis, names)
        for _, ratio, axis in zip(PLOT_COLUMNS, ratios, axes.T)
        if ratio > VARIANCE_TOLERANCE
    ]
    return PrincipalComponents(
        points, (*ratios, *[0.0] * (n_components - len(ratios))), tuple(directions)
    )


def _normalize_sign(direction: np.ndarray, names: list[str]) -> np.ndarray:
    """Resolve the arbitrary sign by making the largest-magnitude loading positive, breaking ties by feature name."""
    magnitudes = np.abs(direction)
    max_index = min(
        np.flatnonzero(magnitudes >= magnitudes.max() - LOADING_TIE_TOLERANCE),
        key=names.__getitem__,
    )
    return direction * np.sign(direction[max_index])
