"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino, 2008).

Similar vectors rank a fixed set of pivots in a similar order. Each vector is therefore added to the posting lists
of its nearest pivots, along with the pivot's rank. A search reads the posting lists of the query's nearest pivots,
ranks vectors by the Spearman footrule distance between the two permutations, and computes the exact cosine
similarity only for the top candidates.

The index is hash-partitioned by id into segments, each with its own posting lists. This spreads hot pivots and
heavily duplicated vectors across all segments, and only each segment's top (query, vector) pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, pmod, row_number, size, xxhash64

from wardcast.llm import batches
from wardcast.runtime import checkpoint_as_parquet

# Footrule distances that differ by less than this fraction of the maximum distance are treated as ties.
FOOTRULE_RESOLUTION = 0.1


@dataclass(frozen=True)
class PermutationIndex:
    """An index of L2-normalised ``pivots`` and one row per segment, holding its vectors and per-pivot posting lists.

    Each vector's permutation is truncated to its ``depth`` nearest pivots.
    """

    pivots: np.ndarray
    depth: int
    segments: DataFrame
    n_segments: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 512,
        depth: int = 64,
        segment_rows: int = 8192,
        sample_rows: int = 20_000,
    ) -> PermutationIndex:
        """Index all (``vec_id``, ``embedding``) rows, selecting pivots from a sample of at most ``sample_rows``.

        A row is skipped if its id is null, or if its vector is null, empty, all zeros, has a null or non-finite
        component, or does not have the most common dimension. Other columns are ignored. Empty input produces an
        empty index.
        """
        dim_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        dim, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        valid_df = _filter_valid_vectors(vectors, dim)
        n_segments = n_rows // segment_rows + 1

        sample = valid_df.sample(min(2 * sample_rows / max(n_rows, 1), 1.0), seed=0)
        sample = (
            sample.orderBy(xxhash64("vec_id", "embedding")).limit(sample_rows).toArrow()
        )
        pivots = _choose_pivots(
            _l2_normalize(_to_scaled_matrix(sample["embedding"].combine_chunks(), dim)),
            n_pivots,
        )
        depth = min(depth, len(pivots))

        schema = (
            f"segment long, ids array<long>, vectors {valid_df.schema['embedding'].dataType.simpleString()}, "
            "file_bounds array<long>, posted_rows array<int>, posted_ranks array<smallint>"
        )
        segments = valid_df.withColumn(
            "segment", _hash_partition_id(n_segments)
        ).groupBy("segment")
        segments = segments.applyInArrow(
            lambda segment: _build_postings(pivots, depth, segment), schema
        )
        return cls(
            pivots, depth, checkpoint_as_parquet(segments, "segments"), n_segments
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        rerank_share: float = 0.1,
        min_rerank: int = 400,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        In each segment, the top ``rerank_share`` fraction by footrule distance (at least ``min_rerank`` vectors) is
        reranked; a value of 1 makes the search exact. Vectors nearly tied with the top ``k`` by footrule distance are
        also reranked, regardless of the number of near-duplicates. Queries run against all segments in blocks of
        ``block_rows``.

        Queries are validated as in ``build`` and never match their own id. Ties are broken by the smaller id.
        Duplicate ids are returned once, with their highest score.
        """
        valid_df = _filter_valid_vectors(queries, self.pivots.shape[1])
        n_blocks = valid_df.count() // block_rows + 1
        n_tasks = min(
            n_blocks * self.n_segments,
            int(valid_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        query_side = valid_df.withColumn(
            "block", _hash_partition_id(n_blocks)
        ).withColumn("segment", _explode_partition_ids(self.n_segments))
        index_side = self.segments.withColumn("block", _explode_partition_ids(n_blocks))
        keys = ("block", "segment")
        query_side, index_side = (
            side.repartition(n_tasks, *keys).groupBy(*keys)
            for side in (query_side, index_side)
        )

        search = partial(
            _search_segment, self.pivots, self.depth, k, rerank_share, min_rerank
        )
        candidates = query_side.cogroup(index_side).applyInArrow(
            lambda block, segment: pa.Table.from_batches(
                search(block, segment), _RESULT_SCHEMA
            ),
            "query_id long, vec_id long, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        max_scores = (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        return max_scores.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_vectors(vectors: DataFrame, dim: int | None = None) -> DataFrame:
    valid_df = vectors.select(col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
    )
    return valid_df if dim is None else valid_df.filter(size("embedding") == dim)


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), n_partitions)


def _explode_partition_ids(n_partitions: int) -> Column:
    return expr(f"explode(sequence(0L, {n_partitions - 1}L))")


def _to_scaled_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to avoid overflow or underflow when squared."""
    matrix = batches.flatten_lists(vectors)[0].astype(np.float64).reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots from the sample by farthest-first traversal, so dense clusters are not overrepresented."""
    pivot_idx = []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(min(n_pivots, len(sample))):
        pivot_idx.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[pivot_idx[-1]])
    return sample[pivot_idx]


def _permutations(matrix: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of each row's ``depth`` nearest pivots, nearest first."""
    chunks = np.array_split(matrix, len(matrix) // 1024 + 1)
    return np.concatenate(
        [
            np.argsort(-chunk @ pivots.T, axis=1)[:, :depth].astype(np.int32)
            for chunk in chunks
        ]
    )


def _build_postings(pivots: np.ndarray, depth: int, segment: pa.Table) -> pa.Table:
    vectors = segment["embedding"].combine_chunks()
    pivot_idx = _permutations(
        _to_scaled_matrix(vectors, pivots.shape[1]), pivots, depth
    ).ravel()
    rows, ranks = np.divmod(np.argsort(pivot_idx, kind="stable"), depth)
    arrays = {
        "ids": segment["vec_id"].combine_chunks(),
        "vectors": vectors.flatten(),
        "file_bounds": batches.sizes_to_offsets(
            np.bincount(pivot_idx, minlength=len(pivots))
        ),
        "posted_rows": rows.astype(np.int32),
        "posted_ranks": ranks.astype(np.int16),
    }
    list_columns = {
        name: batches.to_list_array(values, [0, len(values)])
        for name, values in arrays.items()
    }
    return pa.table({"segment": segment["segment"][:1], **list_columns})


def _search_segment(
    pivots: np.ndarray,
    depth: int,
    k: int,
    share: float,
    min_rerank: int,
    queries: pa.Table,
    segment: pa.Table,
) -> Iterator[pa.RecordBatch]:
    if not len(queries) or not len(segment):
        return
    ids, posting_offsets, posting_rows, posting_ranks = (
        segment[name][0].values.to_numpy()
        for name in ("ids", "file_bounds", "posted_rows", "posted_ranks")
    )
    vectors = _to_scaled_matrix(segment["vectors"].combine_chunks(), pivots.shape[1])
    query_vectors = _to_scaled_matrix(
        queries["embedding"].combine_chunks(), pivots.shape[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    posting_counts = np.diff(posting_offsets)
    cutoff_ranks = np.minimum(
        [k, max(ceil(share * len(ids)), min_rerank)], len(ids) - 1
    )
    max_footrule = depth * (depth + 1)

    for query_id, query, pivot_idx in zip(
        queries["vec_id"].to_numpy(),
        query_vectors,
        _permutations(query_vectors, pivots, depth),
    ):
        # A pivot missing from a permutation gets rank ``depth``, so every shared pivot reduces the distance.
        postings = batches.concat_ranges(
            posting_offsets[pivot_idx], posting_counts[pivot_idx]
        )
        max_rank = np.maximum(
            posting_ranks[postings],
            np.repeat(np.arange(depth), posting_counts[pivot_idx]),
        )
        footrule = max_footrule - 2 * np.bincount(
            posting_rows[postings], depth - max_rank, len(ids)
        )

        kth, cutoff = np.partition(footrule, cutoff_ranks)[cutoff_ranks]
        rows = np.flatnonzero(
            (footrule <= max(cutoff, kth + FOOTRULE_RESOLUTION * max_footrule))
            & (ids != query_id)
        )
        scores = (vectors[rows] * query).sum(axis=1) / (
            norms[rows] * np.linalg.norm(query)
        )
        ranking = np.lexsort((ids[rows], -scores))
        top_k = ranking[
            np.sort(np.unique(ids[rows[ranking]], return_index=True)[1])[:k]
        ]
        yield pa.record_batch(
            [np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]],
            schema=_RESULT_SCHEMA,
        )
