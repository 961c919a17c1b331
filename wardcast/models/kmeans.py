"""Batched k-means, where multiple runs share each pass over the data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Vectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wardcast.models.arrays import from_matrix, to_matrix
from wardcast.models.training import prepare_solver_input, solver_tasks
from wardcast.runtime import run_concurrently

MAX_ITERATIONS = 300
# A run has converged once no centre moves further than this, in standard deviations.
CONVERGENCE_TOLERANCE = 0.01
# Points per packed block. Blocks can be scanned without decoding and fit in the CPU cache.
BLOCK_ROWS = 512


class Clustering(NamedTuple):
    """A run's cluster centres and its within-cluster sum of squares, measured before the final centre update."""

    centres: np.ndarray
    cost: float


def fit_kmeans(
    points_df: DataFrame, n_rows: int, runs: Sequence[tuple[int, int]]
) -> list[Clustering]:
    """Cluster the ``point`` column once per (k, seed) pair, giving the same results as MLlib's ``KMeans``.

    MLlib initialises the centres. Each pass then updates every run that has not converged, so the slowest run
    determines the number of passes. Only per-cluster aggregates are shuffled and collected.
    """
    ordered_df = prepare_solver_input(
        points_df.select("icustay_id", "point"), solver_tasks(n_rows)
    ).select("point")
    initial_centres = _init_centres(
        ordered_df.select(array_to_vector("point").alias("features")), runs
    )
    packed_df = ordered_df.mapInArrow(_pack_blocks, "n int, block binary")
    blocks = packed_df.rdd.map(lambda row: np.frombuffer(row.block).reshape(row.n, -1))
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        blocks.count()
        return _run_lloyd(
            blocks.coalesce(2 * blocks.context.defaultParallelism), initial_centres
        )
    finally:
        blocks.unpersist()


def nearest_centres(point: Column, clusterings: Sequence[Clustering]) -> Column:
    """Return an array column with the index of the point's nearest centre in each clustering."""
    all_centres = [clustering.centres for clustering in clusterings]

    def assign_clusters(points: pa.Array) -> pa.Array:
        block = to_matrix(points, np.float64)
        labels = [
            _relative_distances(block, centres).argmin(axis=0)
            for centres in all_centres
        ]
        return from_matrix(np.column_stack(labels).astype(np.int32))

    return arrow_udf(assign_clusters, "array<int>")(point)


def _init_centres(
    vectors: DataFrame, runs: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """Initialise each run's centres with MLlib's k-means||, sharing one cached copy of all points.

    Calls the Java class directly because both Python APIs convert and cache the input again for every fit, which
    costs several times as much as the initialisation itself.
    """
    spark = vectors.sparkSession
    jvm_spark = spark._jvm.org.apache.spark
    java_matrix = RowMatrix(
        MLUtils.convertVectorColumnsFromML(vectors)
    )._java_matrix_wrapper._java_model
    cached_rdd = java_matrix.rows().persist(
        jvm_spark.storage.StorageLevel.MEMORY_AND_DISK()
    )

    def init_run(run: tuple[int, int]) -> np.ndarray:
        k, seed = run
        model = (
            jvm_spark.mllib.clustering.KMeans()
            .setK(k)
            .setSeed(seed)
            .setMaxIterations(0)
            .run(cached_rdd)
        )
        return np.array(
            [
                Vectors.parse(centre.toString()).toArray()
                for centre in model.clusterCenters()
            ]
        )

    try:
        # Materialise the cache first so concurrent runs do not block on the same partitions.
        cached_rdd.count()
        return run_concurrently(spark, init_run, runs)
    finally:
        cached_rdd.unpersist(False)


def _run_lloyd(blocks: RDD, starts: Sequence[np.ndarray]) -> list[Clustering]:
    active_centres = dict(enumerate(starts))
    results = {}
    for _ in range(MAX_ITERATIONS):
        if not active_centres:
            break
        for run, totals in _cluster_totals(blocks, active_centres).items():
            prev_centres = active_centres.pop(run)
            sizes = totals[:, :1]
            centres = np.divide(
                totals[:, 2:], sizes, out=prev_centres.copy(), where=sizes > 0
            )
            results[run] = Clustering(centres, totals[:, 1].sum())
            if (
                np.linalg.norm(centres - prev_centres, axis=1).max()
                > CONVERGENCE_TOLERANCE
            ):
                active_centres[run] = centres
    return [results[run] for run in range(len(starts))]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = to_matrix(batch["point"].slice(start, BLOCK_ROWS), np.float64)
            yield pa.record_batch(
                [pa.array([len(block)], pa.int32()), pa.array([block.tobytes()])],
                ["n", "block"],
            )


def _relative_distances(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, with shape (n_centres, n_points)."""
    distances = (-2 * centres) @ block.T
    distances += np.square(centres).sum(axis=1, keepdims=True)
    return distances


def _cluster_totals(
    blocks: RDD, centres: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """For each run, return one row per cluster: point count, sum of squared distances and sum of points."""
    ends = np.cumsum([len(run_centres) for run_centres in centres.values()])
    broadcast_centres = blocks.context.broadcast(np.concatenate(list(centres.values())))

    def aggregate_partition(partition: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        n_centres, n_features = broadcast_centres.value.shape
        totals = np.zeros((n_centres, 2 + n_features))
        for block in partition:
            distances = _relative_distances(block, broadcast_centres.value)
            nearest = [
                start + distances[start:end].argmin(axis=0)
                for start, end in zip([0, *ends], ends)
            ]
            one_hot = np.zeros_like(distances)
            one_hot[nearest, np.arange(len(block))] = 1
            totals[:, 0] += one_hot.sum(axis=1)
            totals[:, 1] += np.einsum(
                "ij,ij->i", one_hot, distances
            ) + one_hot @ np.einsum("ij,ij->i", block, block)
            totals[:, 2:] += one_hot @ block
        yield totals

    global_totals = blocks.mapPartitions(aggregate_partition).treeReduce(np.add)
    broadcast_centres.destroy()
    return dict(zip(centres, np.split(global_totals, ends[:-1])))
