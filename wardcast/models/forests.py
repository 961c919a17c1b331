"""Regression forests with millions of nodes, trained and stored on the executors.

Large nodes are split using histograms aggregated across tasks, and form the top tree (``trunks``). The rows of each
smaller node are shuffled to a single task, which builds the entire subtree. Both methods choose the best split over
all rows in the node, so the resulting trees do not depend on where the top tree ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, frexp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    rint,
    row_number,
    size,
    when,
    xxhash64,
)

from wardcast.functions.literals import array_literal
from wardcast.models.arrays import to_matrix
from wardcast.models.branches import (
    NODE,
    Split,
    Splitter,
    bootstrap_counts,
    find_leaf_indices,
    split_leaf,
    attach_subtrees,
    make_leaf,
)
from wardcast.models.training import FitRequest, Model, TrainingData
from wardcast.operators.joins import union_all
from wardcast.runtime import checkpoint

# Approximate maximum number of stays packed into one page.
PAGE_ROWS = 100_000
# Maximum subtree size as a fraction of all stays, clamped to these row counts.
BRANCH_SHARE = 1 / 8
MIN_BRANCH_ROWS = 30_000
MAX_BRANCH_ROWS = 500_000
# Maximum trees a task evaluates per page, reduced if their total bootstrap sample count exceeds the second limit.
GROVE_TREES, GROVE_DRAWS = 20, 3_000_000
# Trees per batch, increased if their total sample count is below the second value. Only one batch has shuffle data
# on disk at a time.
WAVE_TREES, WAVE_DRAWS = 30, 1_900_000

_SPLIT_SCHEMA = "tree long, node long, feature long, cut long, gain double, draws array<double>, days array<double>"
_SUBTREE_SCHEMA = "tree long, node long, nodes binary"
_TOP_TREE = -1
# Maps a tree index to selected leaf indices in its top tree.
_Leaves = Mapping[int, Sequence[int]]


@dataclass(frozen=True)
class Binning:
    """Imputation median and bin edges for each feature position."""

    positions: tuple[int, ...]
    medians: tuple[float, ...]
    edges: tuple[np.ndarray, ...]

    @property
    def widths(self) -> list[int]:
        return [len(edges) + 1 for edges in self.edges]

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(max(self.widths) - 1)

    def encoded(self) -> Column:
        """Return a binary column with the bin indices of each stay's ``features``."""

        def encode(features: pa.Array, _sizes: pa.Array) -> pa.Array:
            values = to_matrix(features, np.float64).take(self.positions, axis=1)
            imputed = np.where(np.isnan(values), self.medians, values)
            bins = [
                edges.searchsorted(column).astype(self.dtype)
                for edges, column in zip(self.edges, imputed.T)
            ]
            return pa.array(
                [row.tobytes() for row in np.column_stack(bins)], pa.binary()
            )

        # The column is referenced twice for the same reason as in ``feature_vector``.
        return arrow_udf(encode, "binary")("features", size("features"))

    def decode(self, encoded: bytes | pa.Buffer) -> np.ndarray:
        """Decode concatenated bin indices into a matrix with one row per stay."""
        return np.frombuffer(encoded, self.dtype).reshape(-1, len(self.positions))


@dataclass(frozen=True)
class ForestModel(Model):
    """A checkpointed table of subforests (``groves``), each an array of ``trees``, and the training label range."""

    binning: Binning
    groves: DataFrame
    n_trees: int
    shortest: float
    longest: float

    @classmethod
    def apply_all(cls, df: DataFrame, models: Mapping[int, ForestModel]) -> DataFrame:
        return union_all(
            model._apply(df.filter(col("model_no") == model_no))
            for model_no, model in models.items()
        )

    def importances(self) -> dict[int, float]:
        positions = self.binning.positions
        trees = self.groves.rdd.flatMap(
            lambda row: [np.frombuffer(tree, NODE) for tree in row.trees]
        )
        gains = trees.map(
            lambda nodes: np.bincount(nodes["feature"], nodes["gain"], len(positions))
        ).reduce(np.add)
        return dict(zip(positions, gains.tolist()))

    def _apply(self, df: DataFrame) -> DataFrame:
        binning = self.binning

        def sum_predictions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for page in _iter_records(batches):
                bins = binning.decode(page["bins"].as_buffer())
                trees = (
                    np.frombuffer(tree.as_buffer(), NODE) for tree in page["trees"]
                )
                prediction_sums = sum(
                    nodes["days"][find_leaf_indices(nodes, bins)] for nodes in trees
                )
                yield pa.record_batch(
                    {"row_key": page["row_key"].values, "votes": prediction_sums}
                )

        binned_df = df.withColumn("bins", binning.encoded()).drop("features")
        binned_df = checkpoint(
            binned_df.withColumn("row_key", monotonically_increasing_id())
        )
        pages_df = _pack_pages(
            binned_df.select("row_key", "bins"), binned_df.count() // PAGE_ROWS + 1
        )
        partial_sums_df = _pairs(pages_df, self.groves).mapInArrow(
            sum_predictions, "row_key long, votes double"
        )
        # Clamp to the training label range. The mean can only fall outside it through rounding error.
        mean = greatest(
            lit(self.shortest), least(lit(self.longest), F.sum("votes") / self.n_trees)
        )
        predictions_df = partial_sums_df.groupBy("row_key").agg(
            array(mean).alias("output")
        )
        return binned_df.drop("bins").join(predictions_df, "row_key").drop("row_key")


def fit_forest(data: TrainingData, request: FitRequest) -> ForestModel:
    """Fit a regression ``Forest``. Requires at least one non-constant feature."""
    forest = request.learner
    train_df = data.part(request.held_out)
    targets = data.targets(request.held_out)
    scaling = data.scaling(request.held_out)
    days = col("los_icu_days")
    medians = {
        position: scaling.scales[position].median
        for position in scaling.varying(request.positions)
    }
    binning = fit_binning(train_df, medians, targets.n, forest.bins)
    min_days, max_days = train_df.agg(F.min(days), F.max(days)).first()
    # Round labels to multiples of a power of two so sums are exact and row order cannot affect ties between splits.
    step = 2.0 ** (frexp(targets.n * max(abs(min_days), abs(max_days)))[1] - 51)
    stays_df = train_df.select(
        xxhash64(lit(forest.seed), "icustay_id", days).alias("row_key"),
        (rint(days / step) * step).alias("days"),
        binning.encoded().alias("bins"),
    )
    builder = _ForestBuilder(
        _pack_pages(
            stays_df, max(forest.tasks(targets.n), ceil(targets.n / PAGE_ROWS))
        ),
        binning,
        Splitter(
            np.cumsum([0, *binning.widths]), forest.max_depth, forest.min_leaf_rows
        ),
        [[make_leaf(targets.mean_days, 0)] for _ in range(forest.trees)],
    )
    leaves = list(builder.grow_trunks(targets.n).items())
    subforest_dfs = []
    batch_size = max(WAVE_TREES, WAVE_DRAWS // targets.n)
    subforest_size = min(GROVE_TREES, ceil(GROVE_DRAWS / targets.n))
    for start in range(0, forest.trees, batch_size):
        batch = dict(leaves[start : start + batch_size])
        subforest_dfs.append(builder.finish(batch, ceil(len(batch) / subforest_size)))
    return ForestModel(
        binning, union_all(subforest_dfs), forest.trees, min_days, max_days
    )


def fit_binning(
    df: DataFrame, medians: Mapping[int, float], n_rows: int, max_bins: int
) -> Binning:
    """Fit up to ``max_bins`` quantile bins per imputed feature over all rows, or one per distinct value if they fit."""
    median = get(
        array_literal(map(medians.get, range(max(medians) + 1)), "double"), "position"
    )
    values_df = df.select(
        posexplode_outer("features").alias("position", "value")
    ).filter(median.isNotNull())
    counts_df = values_df.groupBy(
        "position", coalesce(col("value").cast("double"), median).alias("value")
    ).count()
    by_feature = Window.partitionBy("position")
    by_value = by_feature.orderBy("value")
    # Cap the weight so that a frequent value uses only one bin, leaving the rest for other values.
    weight = least("count", lit(ceil(n_rows / max_bins)))
    quantile = floor(
        max_bins
        * (F.sum(weight).over(by_value) - weight / 2)
        / F.sum(weight).over(by_feature)
    )
    bin_id = when(
        count("*").over(by_feature) <= max_bins, row_number().over(by_value)
    ).otherwise(quantile)
    edge = when(
        lead("bin").over(by_value) > col("bin"),
        (col("value") + lead("value").over(by_value)) / 2,
    )
    edges_df = counts_df.withColumn("bin", bin_id).select(
        "position", edge.alias("edge")
    )
    edges = dict(edges_df.groupBy("position").agg(collect_list("edge")).collect())
    return Binning(
        tuple(medians),
        tuple(medians.values()),
        tuple(np.sort(edges[position]) for position in medians),
    )


@dataclass(frozen=True)
class _ForestBuilder:
    """Forest training state. Only the top trees (``trunks``) are held on the driver."""

    pages: DataFrame
    binning: Binning
    splitter: Splitter
    trunks: list[list[tuple]]

    def grow_trunks(self, n_rows: int) -> dict[int, list[int]]:
        """Split the large nodes of all trees level by level, and return the leaves that are small enough for a task."""
        max_subtree_rows = min(
            max(n_rows * BRANCH_SHARE, MIN_BRANCH_ROWS), MAX_BRANCH_ROWS
        )
        small_nodes = {tree: [] for tree in range(len(self.trunks))}
        frontier = [(tree, 0, n_rows) for tree in small_nodes]
        for depth in range(self.splitter.max_depth + 1):
            large_nodes = {tree: [] for tree in small_nodes}
            for tree, node, n_samples in frontier:
                if self.splitter.may_split(n_samples, depth):
                    (large_nodes if n_samples > max_subtree_rows else small_nodes)[
                        tree
                    ].append(node)
            if not any(large_nodes.values()):
                break
            frontier = []
            for tree, node, split in self._best_splits(large_nodes):
                left = split_leaf(self.trunks[tree], node, split)
                frontier += [
                    (tree, left + side, n_samples)
                    for side, n_samples in enumerate(split.draws)
                ]
        return small_nodes

    def finish(self, leaves: _Leaves, n_subforests: int) -> DataFrame:
        """Build and attach subtrees at ``leaves``, returning a checkpointed table with a ``trees`` array per row."""

        def assemble_trees(group: pa.Table) -> pa.Table:
            trees: dict[int, dict[int, np.ndarray]] = {}
            for row in group.sort_by("tree").to_pylist():
                trees.setdefault(row["tree"], {})[row["node"]] = np.frombuffer(
                    row["nodes"], NODE
                )
            return pa.table(
                {
                    "trees": [
                        [
                            attach_subtrees(parts.pop(_TOP_TREE), parts).tobytes()
                            for parts in trees.values()
                        ]
                    ]
                }
            )

        top_trees = [
            (tree, _TOP_TREE, np.array(self.trunks[tree], NODE).tobytes())
            for tree in leaves
        ]
        df = self._branches(leaves).union(
            self.pages.sparkSession.createDataFrame(top_trees, _SUBTREE_SCHEMA)
        )
        df = df.withColumn(
            "grove", col("tree").cast("int") % n_subforests
        ).repartitionById(n_subforests, "grove")
        subforests_df = df.groupBy("grove").applyInArrow(
            assemble_trees, "trees array<binary>"
        )
        checkpointed_df = checkpoint(subforests_df)
        subforests_df.rdd.cleanShuffleDependencies(blocking=True)
        return checkpointed_df

    def _branches(self, leaves: _Leaves) -> DataFrame:
        """Build the subtree rooted at each leaf and return its serialised ``nodes``."""
        binning, splitter = self.binning, self.splitter

        def compress_rows(
            bins: np.ndarray, sums: np.ndarray, row_indices: np.ndarray
        ) -> dict[str, bytes]:
            return {
                "bins": _compress(bins[row_indices].T),
                "sums": _compress(sums[row_indices]),
            }

        def build_subtree(group: pa.Table) -> pa.Table:
            columns = [
                _decompress(part, binning.dtype).reshape(len(binning.positions), -1)
                for part in group["bins"]
            ]
            sums = np.concatenate(
                [_decompress(part, complex) for part in group["sums"]]
            )
            nodes = splitter.grow(
                np.hstack(columns).T.copy(), sums, group["depth"][0].as_py()
            )
            return pa.Table.from_pylist(
                [{**_node_key(group), "nodes": nodes.tobytes()}]
            )

        parallelism = self.pages.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(
            sum(map(len, leaves.values())),
            2 * parallelism * self.pages.rdd.getNumPartitions(),
        )
        df = self._per_leaf(
            leaves, compress_rows, "bins binary, sums binary"
        ).repartition(max(n_tasks, 1), "tree", "node")
        return df.groupBy("tree", "node").applyInArrow(build_subtree, _SUBTREE_SCHEMA)

    def _best_splits(self, leaves: _Leaves) -> list[tuple[int, int, Split]]:
        splitter = self.splitter

        def build_histogram(
            bins: np.ndarray, sums: np.ndarray, row_indices: np.ndarray
        ) -> dict[str, bytes]:
            return {"histogram": splitter.histogram(bins, sums, row_indices).tobytes()}

        def find_best_split(group: pa.Table) -> pa.Table:
            split = splitter.best(
                sum(np.frombuffer(part.as_py(), complex) for part in group["histogram"])
            )
            return pa.Table.from_pylist(
                [_node_key(group) | split._asdict()] if split else []
            )

        histograms_df = self._per_leaf(leaves, build_histogram, "histogram binary")
        splits_df = histograms_df.groupBy("tree", "node").applyInArrow(
            find_best_split, _SPLIT_SCHEMA
        )
        splits = [
            (tree, node, Split(*split))
            for tree, node, *split in sorted(splits_df.collect())
        ]
        splits_df.rdd.cleanShuffleDependencies(blocking=True)
        return splits

    def _per_leaf(
        self, leaves: _Leaves, agg_fn: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Apply ``agg_fn`` to the sampled stays of each (page, leaf) pair. ``schema`` describes its output columns."""
        binning = self.binning
        top_trees = [np.array(top_tree, NODE) for top_tree in self.trunks]
        trees = [tree for tree, tree_leaves in leaves.items() if tree_leaves]
        n_subforests = max(ceil(len(trees) / GROVE_TREES), 1)

        def scan_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for page in _iter_records(batches):
                keys = page["row_key"].values.to_numpy()
                days = page["days"].values.to_numpy()
                bins = binning.decode(page["bins"].as_buffer())
                for tree in trees[page["id"].as_py() :: n_subforests]:
                    counts = bootstrap_counts(keys, tree)
                    sums = counts * (1 + 1j * days)
                    leaf_ids = np.where(
                        counts, find_leaf_indices(top_trees[tree], bins), -1
                    )
                    for node in leaves[tree]:
                        if len(row_indices := np.flatnonzero(leaf_ids == node)):
                            node_info = {
                                "tree": tree,
                                "node": node,
                                "depth": int(top_trees[tree]["depth"][node]),
                            }
                            yield pa.RecordBatch.from_pylist(
                                [node_info | agg_fn(bins, sums, row_indices)]
                            )

        subforests_df = self.pages.sparkSession.range(
            n_subforests, numPartitions=n_subforests
        )
        return _pairs(self.pages, subforests_df).mapInArrow(
            scan_pages, f"tree long, node long, depth long, {schema}"
        )


def _pack_pages(stays_df: DataFrame, n_pages: int) -> DataFrame:
    """Pack stays into ``n_pages`` checkpointed rows, concatenating ``bins`` and collecting other columns as arrays."""
    fields = [field for field in stays_df.schema if field.name != "bins"]
    names = [field.name for field in fields]

    def pack_page(page: pa.Table) -> pa.Table:
        arrays = {name: [page[name].to_numpy()] for name in names}
        return pa.table({"bins": [b"".join(page["bins"].to_pylist())], **arrays})

    schema = ", ".join(
        [
            "bins binary",
            *(
                f"{field.name} array<{field.dataType.simpleString()}>"
                for field in fields
            ),
        ]
    )
    paged_df = stays_df.withColumn("page", pmod(F.hash("row_key"), lit(n_pages)))
    return checkpoint(
        paged_df.repartitionById(n_pages, "page")
        .groupBy("page")
        .applyInArrow(pack_page, schema)
    )


def _pairs(pages_df: DataFrame, subforests_df: DataFrame) -> DataFrame:
    """Cross join pages with subforests, using one task per pair of partitions. Neither side is broadcast."""
    return pages_df.crossJoin(subforests_df.hint("shuffle_replicate_nl"))


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _compress(values: np.ndarray) -> bytes:
    """Compress with zstd, as stays are shuffled once per tree and Spark's default codec does poorly on small values."""
    return values.nbytes.to_bytes(8) + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def _decompress(compressed: pa.BinaryScalar, dtype: np.dtype | type) -> np.ndarray:
    buffer = compressed.as_buffer()
    return np.frombuffer(
        pa.decompress(buffer[8:], int.from_bytes(buffer[:8]), "zstd"), dtype
    )


def _node_key(group: pa.Table) -> dict[str, int]:
    return {name: group[name][0].as_py() for name in ("tree", "node")}
