"""Tests for the recall and exactness of the permutation index against brute-force k-NN."""

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import assert_same_rows, tuples
from wardcast.llm import queries
from wardcast.llm.neighbours import PermutationIndex

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_stride=50, k=5):
    ids, vectors = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (unit_vectors * unit_vectors[query]).sum(axis=1)
        nearest = [row for row in np.lexsort((ids, -scores))[: k + 1] if row != query][
            :k
        ]
        yield from (
            (int(ids[query]), rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(nearest, 1)
        )


def recall(actual, expected):
    truth = {(query, neighbour): score for query, _, neighbour, score in expected}
    hits = [
        (score, truth[query, neighbour])
        for query, _, neighbour, score in actual
        if (query, neighbour) in truth
    ]
    assert len(actual) == len(truth) and all(
        score == pytest.approx(true_score, abs=1e-14) for score, true_score in hits
    )
    return len(hits) / len(truth)


def test_nearest_neighbours_query_has_high_recall(spark, large_dir):
    expected = brute_force_knn(
        corpus.read_sample_rows(large_dir, "embeddings", "vec_id", "embedding")
    )
    assert (
        recall(tuples(queries.nearest_neighbours(spark, large_dir)), expected) >= 0.95
    )


@pytest.mark.parametrize("noise", [0, 0.05])
def test_high_recall_across_segments_with_many_duplicate_vectors(spark, noise):
    vectors = np.random.default_rng(0).normal(size=(18_000, 64))
    vectors[::3] = vectors[0] + noise * vectors[::3]
    rows = list(enumerate(vectors.tolist()))
    embeddings = corpus.table(spark, rows, VECTOR_SCHEMA)
    actual = PermutationIndex.build(embeddings, sample_rows=3000).search(
        embeddings.filter("vec_id % 100 = 0"), block_rows=70
    )
    assert recall(tuples(actual), brute_force_knn(rows, 100)) >= 0.95


def test_full_reranking_matches_brute_force(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(300, 8)).tolist()))
    embeddings = corpus.table(spark, rows, VECTOR_SCHEMA)
    actual = PermutationIndex.build(
        embeddings, n_pivots=16, depth=2, segment_rows=70
    ).search(embeddings, 5, 1.0, min_rerank=1)
    assert_same_rows(tuples(actual), brute_force_knn(rows, 1))


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (4, [0.0, 1.0]),
        (4, [-1.0, 0.0]),
        (4, [0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows += [
        (None, [1.0, 0.0]),
        *((50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    embeddings = corpus.with_conflicting_columns(
        corpus.table(spark, rows, VECTOR_SCHEMA)
    )
    actual = PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0")
    )
    assert sorted(tuples(actual)) == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, 0.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings = corpus.table(spark, rows, VECTOR_SCHEMA)
    assert PermutationIndex.build(embeddings).search(embeddings).collect() == []
