"""Tests for the prefix-filtered decontamination join against a brute-force sliding-window reference."""

import random
import re
from math import ceil

import duckdb
import pytest

from tests.llm import corpus
from tests.support import assert_same_rows, session_settings, tuples
from wardcast.llm import decontamination, queries

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window_size=10, min_overlap=1.0):
    windows = [
        (
            "" if item_id is None else str(item_id),
            item_words[start : start + window_size],
        )
        for item_id, item_words in ((item_id, words(text)) for item_id, text in items)
        for start in range(max(len(item_words) - window_size + 1, bool(item_words)))
    ]
    for doc_id, text in rows:
        doc_words = words(text)
        hit_mask = [False] * len(doc_words)
        matched_ids = set()
        for item_id, window in windows:
            width = min(len(window), 3)
            offsets = range(len(window) - width + 1)
            for start in range(len(doc_words) - len(window) + 1):
                if min_overlap == 1 and doc_words[start] != window[0]:
                    continue
                n_matches = sum(
                    doc_words[start + i : start + i + width] == window[i : i + width]
                    for i in offsets
                )
                if n_matches >= ceil(min_overlap * len(offsets)):
                    hit_mask[start : start + len(window)] = [True] * len(window)
                    matched_ids.add(item_id)
        yield doc_id, len(doc_words), corpus.mask_to_spans(hit_mask), sorted(
            matched_ids
        )


def collect_contamination(df):
    return [
        (row.doc_id, row.n_words, list(map(tuple, row.hits)), row.item_ids)
        for row in df.collect()
    ]


def test_edge_case_documents_and_items_match_brute_force(spark):
    rows = [
        *corpus.make_edge_case_documents(),
        (50, "Two, WORDS! two"),
        (51, "É"),
        (52, "é"),
    ]
    items = [(10, rows[-4][1][100:300]), (9, "two-words"), (9, "one"), (None, "one")]
    items += [(1, None), (2, "?!"), (3, "é"), (3, "é")]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows))
    benchmark = corpus.with_conflicting_columns(
        corpus.table(spark, items, BENCHMARK_SCHEMA)
    )
    expected = list(brute_force_contamination(rows, items))
    assert_same_rows(
        collect_contamination(decontamination.find_contamination(docs, benchmark)),
        expected,
    )

    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    expected_clean = [row for row, (_, _, hits, _) in zip(rows, expected) if not hits]
    assert_same_rows(tuples(clean_docs.select("doc_id", "text")), expected_clean)
    corpus.assert_conflicting_columns_preserved(clean_docs)


@pytest.mark.parametrize("share", [1.0, 0.5])
def test_small_vocabulary_with_multiple_scans_matches_brute_force(
    spark, monkeypatch, share
):
    monkeypatch.setattr(decontamination, "SCAN_SHINGLES", 20)
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in range(80)
    ]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randrange(4, 12))))
        for item_id in range(12)
    ]
    docs = corpus.table(spark, rows)
    benchmark = corpus.table(spark, items, BENCHMARK_SCHEMA)
    with session_settings(spark, corpus.NO_BROADCAST):
        actual = decontamination.find_contamination(docs, benchmark, 7, share)
        assert_same_rows(
            collect_contamination(actual),
            brute_force_contamination(rows, items, 7, share),
        )


def test_benchmark_overlap_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'"
            )
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(contaminated for *_, contaminated in expected)
    assert_same_rows(tuples(queries.benchmark_overlap(spark, small_dir)), expected)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    actual = decontamination.find_contamination(
        corpus.table(spark, rows), corpus.table(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_contamination(actual) == list(brute_force_contamination(rows, items))
