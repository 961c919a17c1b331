"""Tests for SimHash grouping, the Gray-order index and connected components against an all-pairs reference."""

import random

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import assert_same_rows, session_settings, tuples
from wardcast.llm import queries, simhash
from wardcast.llm.components import connected_components
from wardcast.llm.gray_index import find_hamming_edges


def expected_groups(rows):
    fingerprints = [corpus.reference_simhash(text) for _, text in rows]
    groups = corpus.hamming_groups(fingerprints, 4)
    doc_groups = sorted(
        (
            (doc_id, group)
            for (doc_id, _), group in zip(rows, groups)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_doc_ids = {group: doc_id for doc_id, group in doc_groups}
    return [
        (doc_id, fingerprint, min_doc_ids.get(group))
        for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups)
    ]


def test_edge_case_documents_match_brute_force(spark):
    rows = [*corpus.make_edge_case_documents(), (None, "nobody numbered this one")]
    actual = tuples(
        simhash.find_near_duplicates(
            corpus.with_conflicting_columns(corpus.table(spark, rows))
        )
    )
    assert_same_rows(
        [(doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual],
        expected_groups(rows),
    )


def test_near_duplicate_groups_matches_brute_force(spark, small_dir):
    expected = expected_groups(
        corpus.read_sample_rows(small_dir, "documents", "doc_id", "text")
    )
    actual = tuples(queries.near_duplicate_groups(spark, small_dir))
    assert_same_rows(
        actual,
        [
            (doc_id, f"{fingerprint:016x}", group)
            for doc_id, fingerprint, group in expected
        ],
    )


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(0, 500), (4, 300), (7, 100_000)]
)
def test_sparse_hamming_edges_connect_random_walks_and_dense_cluster(
    spark, max_distance, page_size
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for _ in range(100):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + (rng.random() < 0.3))
            )
            fingerprints.add(fingerprint)
    fingerprints = sorted(
        fingerprints
        | {
            0x0123456789ABCDEF ^ (rng.getrandbits(64) & 0x8421084210842108)
            for _ in range(800)
        }
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = tuples(
        find_hamming_edges(
            corpus.table(spark, zip(signed), "fingerprint long"),
            max_distance,
            page_size,
        )
    )

    node_index = {fingerprint: i for i, fingerprint in enumerate(signed)}
    labels = np.arange(len(fingerprints))
    for edge in edges:
        low, high = sorted(labels[node_index[node]] for node in edge)
        labels[labels == high] = low
    assert labels.tolist() == corpus.hamming_groups(fingerprints, max_distance)
    assert len(edges) < 10 * len(fingerprints)


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(0).sample(range(100, 164), 64)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 3500)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    with session_settings(spark, corpus.NO_BROADCAST):
        roots = tuples(
            connected_components(corpus.table(spark, edges, "a long, b long"))
        )
    expected = [(node, 100) for node in range(101, 164)] + [
        (node, 1000) for node in (*range(1001, 3500), 5000)
    ]
    assert_same_rows(roots, [*expected, (9, 8)])


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = corpus.make_edge_case_documents()
    deduplicated_df = simhash.drop_near_duplicates(
        corpus.with_conflicting_columns(corpus.table(spark, rows))
    )
    groups = corpus.hamming_groups(
        [corpus.reference_simhash(text) for _, text in rows], 4
    )
    expected_by_group = {
        group: (min_doc_id,)
        for group, (_, _, min_doc_id) in zip(groups, expected_groups(rows))
    }
    assert_same_rows(
        tuples(deduplicated_df.select("doc_id")), expected_by_group.values()
    )
    corpus.assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(corpus.table(spark, [])).count() == 0
