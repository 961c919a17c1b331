"""Feature vector assembly for MLlib."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, size

from wardcast.models.arrays import from_matrix, to_matrix
from wardcast.operators.preprocess import Scaling


def feature_vector(
    scaling: Scaling,
    positions: Sequence[int],
    standardise: bool = False,
    padding: int = 0,
) -> Column:
    """Build a dense vector matching ``scaling.filled`` or ``scaling.standardised`` for usable feature positions.

    Those expressions and ``array_to_vector`` box every value, so this uses a vectorised Arrow UDF instead.
    ``padding`` zeros are appended to each vector.
    """
    indices = list(positions)
    scales = [scaling.scales[position] for position in positions]
    medians, means, divisors = np.reshape(
        [(scale.median, scale.mean, scale.unit) for scale in scales], (-1, 3)
    ).T

    def vectorise(features: pa.Array, _sizes: pa.Array) -> pa.Array:
        values = to_matrix(features, np.float64)
        null_mask = (
            features.flatten()
            .is_null()
            .to_numpy(zero_copy_only=False)
            .reshape(values.shape)
        )
        imputed = np.where(
            null_mask.take(indices, axis=1), medians, values.take(indices, axis=1)
        )
        return _to_dense_vectors(
            np.pad(
                (imputed - means) / divisors if standardise else imputed,
                ((0, 0), (0, padding)),
            )
        )

    # Reference the column twice so Spark does not inline it into the UDF call, where nested lambdas
    # such as ``array_take`` cannot be evaluated.
    return arrow_udf(vectorise, VectorUDT())("features", size("features"))


def _to_dense_vectors(matrix: np.ndarray) -> pa.StructArray:
    """Convert each matrix row to a dense ``VectorUDT`` struct: type 1, with null size and indices."""
    n = len(matrix)
    fields = (
        np.ones(n, np.int8),
        pa.nulls(n, pa.int32()),
        pa.nulls(n, pa.list_(pa.int32())),
        from_matrix(matrix),
    )
    return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])
