"""Tests for suffix arrays and repeated substring removal against a brute-force reference."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import assert_same_rows, get_physical_plan, session_settings, tuples
from wardcast.llm import queries, repeats
from wardcast.llm.suffix_sort import build_lcp_array, build_suffix_array


def assert_finds_all_repeats(spark, rows, width=50, **options):
    actual = repeats.find_repeats(corpus.table(spark, rows), width, **options).collect()
    expected = [
        (*row, spans) for row, spans in zip(rows, corpus.repeated_spans(rows, width))
    ]
    assert_same_rows(
        [(row.doc_id, row.text, list(map(tuple, row.repeats))) for row in actual],
        expected,
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=150).map(bytes),
    st.integers(1, 160),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(text))) and padded == sorted(padded)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_edge_case_documents_match_brute_force(spark):
    assert_finds_all_repeats(spark, corpus.make_edge_case_documents())


@pytest.mark.parametrize("width", [1, 7, 16])
def test_small_block_and_bucket_sizes_do_not_affect_results(spark, monkeypatch, width):
    for name, size in {
        "HASHED_BYTES": 100,
        "COMBINED_BYTES": 500,
        "SORTED_BYTES": 200,
        "BUCKET_ANCHORS": 99,
    }.items():
        monkeypatch.setattr(repeats, name, size)
    rng = random.Random(width)
    rows = [
        (rng.randrange(70), "".join(rng.choices("ab", k=rng.randrange(200))))
        for _ in range(80)
    ]
    assert_finds_all_repeats(spark, rows, width)


def test_finds_repeats_when_hot_anchors_are_partitioned_by_window(spark):
    rng = random.Random(1)
    boilerplate = "all rights are reserved by the owners of this"
    rows = [
        (i, f"{corpus.random_text(rng, 9)} {boilerplate} {corpus.random_text(rng, 9)}")
        for i in range(400)
    ]
    assert len(repeats._find_hot_anchors(corpus.table(spark, rows), 50, crowd=20))
    assert_finds_all_repeats(spark, rows, crowd=20)


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    repeated = "x" * 49
    rows = [
        (1, f"é{repeated}é"),
        (2, f"1©{repeated}è2"),
        (3, f"é{repeated}é"),
        (4, None),
        (5, ""),
        (6, "\ufffd"),
    ]
    deduplicated_df = repeats.remove_repeats(
        corpus.with_conflicting_columns(corpus.table(spark, rows)).selectExpr(
            "*", "7 AS repeats"
        )
    )
    assert_same_rows(
        tuples(deduplicated_df.select("doc_id", "text")),
        [rows[0], (2, "12"), *rows[3:]],
    )
    corpus.assert_conflicting_columns_preserved(deduplicated_df.filter("repeats = 7"))


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(corpus.table(spark, [])).count() == 0


def test_repeated_passages_matches_brute_force_and_reuses_shuffle(spark, tiny_dir):
    rows = corpus.read_sample_rows(tiny_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(rows, corpus.repeated_spans(rows)):
        data, offsets = text.encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        remaining = b"".join(
            data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    with session_settings(spark, corpus.NO_BROADCAST):
        result_df = queries.repeated_passages(spark, tiny_dir)
        assert_same_rows(result_df.collect(), expected)
    assert "ReusedExchange" in get_physical_plan(result_df)
