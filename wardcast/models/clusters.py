"""K-means sweep over cluster counts, with silhouette scoring and cluster profiling."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import isclose

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    bround,
    col,
    count,
    desc_nulls_last,
    expr,
    inline,
    lit,
    row_number,
    struct,
    substring_index,
    zeroifnull,
)

from wardcast.config import ClusterConfig
from wardcast.functions.lengths import CLASS_THRESHOLDS, ClassEdges
from wardcast.models.arrays import from_matrix, to_matrix
from wardcast.models.components import Points
from wardcast.models.kmeans import Clustering, fit_kmeans, nearest_centres
from wardcast.operators.quantiles import MEDIAN, exact_quantiles
from wardcast.operators.splits import sample_stays
from wardcast.runtime import checkpoint

# The silhouette sample is broadcast, so its size (stays times features) is capped.
MAX_SAMPLE_CELLS = 25_000_000
DISTANCE_BLOCK_ROWS = 256


def compute_silhouettes(
    points: DataFrame, label_columns: Sequence[str], seed: int, size: int
) -> DataFrame:
    """Compute ``n_scored`` and the mean ``a``, ``b`` and ``silhouette`` per label column, on one shared sample.

    Uses Euclidean distance; MLlib's evaluator offers only the squared form, which gives different scores. Each
    task sums its points' distances to the broadcast sample per cluster, so pairs are never materialized as rows.
    """
    sample = checkpoint(
        sample_stays(points.select("icustay_id", "point", *label_columns), size, seed)
    )
    (n_cells,) = sample.agg(zeroifnull(F.sum(F.size("point")))).first()
    if n_cells > MAX_SAMPLE_CELLS:
        raise ValueError(
            f"a silhouette sample of {size} stays is too large to broadcast; take a smaller one"
        )
    sc = points.sparkSession.sparkContext
    sample_bc = sc.broadcast(sample.toArrow())

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sample_points = to_matrix(
                sample_bc.value["point"].combine_chunks(), np.float64
            )
            for offset in range(0, len(batch), DISTANCE_BLOCK_ROWS):
                block = batch.slice(offset, DISTANCE_BLOCK_ROWS)
                distances = _pairwise_distances(
                    to_matrix(block["point"], np.float64), sample_points
                )
                for name in label_columns:
                    scores = _silhouette_samples(
                        distances,
                        np.asarray(block[name]),
                        np.asarray(sample_bc.value[name]),
                    )
                    columns = [pa.array(values, from_pandas=True) for values in scores]
                    yield pa.record_batch(
                        [pa.repeat(name, len(block)), *columns],
                        ["labelling", "a", "b", "score"],
                    )

    return (
        sample.repartition(sc.defaultParallelism, "draw")
        .mapInArrow(
            score_partition, "labelling string, a double, b double, score double"
        )
        .groupBy("labelling")
        .agg(
            count("*").alias("n_scored"),
            avg("a").alias("mean_a"),
            avg("b").alias("mean_b"),
            avg("score").alias("silhouette"),
        )
    )


def _pairwise_distances(block: np.ndarray, sample_points: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances with one matrix product, zeroing the cancellation error between equal points."""
    norms = np.einsum("ij,ij->i", block, block)[:, None] + np.einsum(
        "ij,ij->i", sample_points, sample_points
    )
    squared = norms - 2 * block @ sample_points.T
    return np.sqrt(np.where(squared > 1e-13 * norms, squared, 0.0))


def _silhouette_samples(
    distances: np.ndarray, block_labels: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each point's a, b and silhouette score, or NaN if there are fewer than two clusters."""
    clusters, membership, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(clusters) < 2:
        return np.full((3, len(block_labels)), np.nan)
    sums = distances @ np.eye(len(clusters))[membership]
    is_member = block_labels[:, None] == clusters
    n_peers = is_member @ sizes - 1
    a = sums[is_member] / np.maximum(n_peers, 1)
    b = np.where(is_member, np.inf, sums / sizes).min(axis=1)
    denom = np.maximum(a, b)
    return np.array(
        [
            a,
            b,
            np.divide(
                b - a, denom, out=np.zeros_like(a), where=(denom > 0) & (n_peers > 0)
            ),
        ]
    )


@dataclass(frozen=True)
class ClusterSweep:
    """Sweep results: ``assigned`` has the points with a ``cluster_<k>`` column per k; ``scores`` has a row per k."""

    assigned: DataFrame
    scores: DataFrame
    counts: tuple[int, ...]

    def memberships(self) -> DataFrame:
        """Return one cluster assignment per k and stay, joined with the scores for that k."""
        return _unpivot_by_k(self.assigned, self.counts, "icustay_id").join(
            broadcast(self.scores), "k"
        )

    def best_count(self) -> int:
        """Return the k with the highest silhouette score. Ties go to the smallest k."""
        best = self.scores.where("is_best").first()
        return best.k if best else min(self.counts)


def sweep_clusters(
    points: Points, seed: int, config: ClusterConfig = ClusterConfig()
) -> ClusterSweep:
    """Cluster all points for each k, keep the initialization with the lowest inertia, and score it by silhouette."""
    counts = config.counts
    best = _fit_best_clusterings(points, seed, counts, config.starts)
    labelled = points.rows.withColumn(
        "labels", nearest_centres(col("point"), list(best.values()))
    )
    columns = {f"cluster_{k}": col("labels")[i] for i, k in enumerate(best)}
    assigned = checkpoint(labelled.withColumns(columns).drop("labels"))
    silhouettes = compute_silhouettes(
        assigned, [f"cluster_{k}" for k in counts], seed, config.silhouette_sample
    ).select(substring_index("labelling", "_", -1).cast("int").alias("k"), "silhouette")
    rank = row_number().over(Window.orderBy(desc_nulls_last("silhouette"), "k"))
    scores = (
        _compute_inertia(assigned, best)
        .join(silhouettes, "k")
        .withColumn("is_best", rank == 1)
    )
    return ClusterSweep(assigned, checkpoint(scores), counts)


def _fit_best_clusterings(
    points: Points, seed: int, counts: Sequence[int], starts: int
) -> dict[int, Clustering]:
    if not points.positions:
        return dict.fromkeys(counts, Clustering(np.zeros((1, 0)), 0.0))
    runs = fit_kmeans(
        points.rows,
        points.count,
        [(k, seed + start) for k in counts for start in range(starts)],
    )
    return {
        k: _select_lowest_cost(runs[i * starts : (i + 1) * starts])
        for i, k in enumerate(counts)
    }


def _compute_inertia(
    assigned: DataFrame, clusterings: Mapping[int, Clustering]
) -> DataFrame:
    """Compute the within-cluster sum of squares for each k, in one scan that emits only per-batch aggregates.

    Residuals are taken from the fitted centres, which are close enough to the cluster means that the correction
    avoids catastrophic cancellation.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = to_matrix(batch["point"], np.float64)
            totals = []
            sums = []
            for k, clustering in clusterings.items():
                labels = np.asarray(batch[f"cluster_{k}"])
                for cluster in np.unique(labels).tolist():
                    deltas = block[labels == cluster] - clustering.centres[cluster]
                    totals.append(
                        {
                            "k": k,
                            "cluster": cluster,
                            "n": len(deltas),
                            "squares": np.vdot(deltas, deltas),
                        }
                    )
                    sums.append(deltas.sum(axis=0))
            yield pa.RecordBatch.from_pylist(totals).append_column(
                "sums", from_matrix(np.array(sums))
            )

    labelled = assigned.select("point", *[f"cluster_{k}" for k in clusterings])
    return (
        labelled.mapInArrow(
            aggregate_batches,
            "k long, cluster long, n long, squares double, sums array<double>",
        )
        .selectExpr(
            "int(k) AS k",
            "cluster",
            "n",
            "squares",
            "posexplode_outer(sums) AS (position, total)",
        )
        .groupBy("k", "cluster", "position")
        .agg(
            expr("sum(squares) AS squares"),
            expr("zeroifnull(power(sum(total), 2) / sum(n)) AS excess"),
        )
        .groupBy("k", "cluster")
        .agg(expr("greatest(max(squares) - sum(excess), 0) AS inertia"))
        .groupBy("k")
        .agg(F.sum("inertia").alias("inertia"))
    )


def _select_lowest_cost(starts: Sequence[Clustering]) -> Clustering:
    """Return the first run whose cost is within floating-point tolerance of the minimum."""
    min_cost = min(run.cost for run in starts)
    return next(
        run
        for run in starts
        if isclose(run.cost, min_cost, rel_tol=1e-12, abs_tol=1e-9)
    )


def _unpivot_by_k(assigned: DataFrame, counts: Sequence[int], column: str) -> DataFrame:
    labels = [
        struct(lit(k).alias("k"), col(f"cluster_{k}").alias("cluster")) for k in counts
    ]
    return assigned.select(column, inline(array(*labels))).select(
        "k", column, "cluster"
    )


def cluster_profile(
    stays: DataFrame, edges: ClassEdges = CLASS_THRESHOLDS
) -> DataFrame:
    """Summarize each ``cluster``: size, mean and median length of stay, and share of long stays, to two decimals."""
    days = col("los_icu_days")
    medians = exact_quantiles(stays, ["cluster"], "los_icu_days", MEDIAN)
    means = stays.groupBy("cluster").agg(
        avg(days).alias("mean"), avg((days > edges.medium).cast("double")).alias("long")
    )
    return medians.join(means, "cluster").select(
        "cluster",
        col("n").alias("cluster_n"),
        bround("mean", 2).alias("los_mean"),
        bround("median", 2).alias("los_median"),
        bround("long", 2).alias("pct_long"),
    )
