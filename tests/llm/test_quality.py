"""Tests for the co-trained quality classifiers: holdout accuracy, calibration and pseudo-labelling across views."""

import random

import pytest

from tests.llm import corpus
from tests.support import assert_same_rows, tuples
from wardcast.llm import queries
from wardcast.llm.quality import fit_quality

PAGES = f"{corpus.DOCUMENT_SCHEMA}, source string, lang string"
FLAWS = "doc_id long, junk boolean"


def test_model_is_accurate_and_calibrated_on_holdout_set(spark, large_dir):
    docs, labels = (
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = queries.fit_default_quality_model(docs, labels.where("doc_id % 4 != 0"))
    holdout = (
        model.score(docs)
        .drop("text")
        .join(labels.where("doc_id % 4 = 0"), "doc_id")
        .toPandas()
    )
    is_clean = (holdout.quality == 1) & (holdout.toxic == 0)
    assert holdout.keep[is_clean].mean() > 0.99
    assert (
        holdout.keep[holdout.quality == 0].mean() < 0.05
        and holdout.keep[holdout.toxic == 1].mean() < 0.05
    )
    assert ((holdout.score - is_clean) ** 2).mean() < 0.015


def test_content_view_learns_unlabelled_junk_from_metadata_pseudo_labels(spark):
    # Synthetic junk from one content farm: labelled pages have stray symbols, unlabelled pages have stray capitals.
    rng = random.Random(0)
    specs = [
        ("a", "news", 900),
        ("#", "farm", 600),
        ("a", "news", 900),
        ("A", "farm", 900),
        ("A", "new", 50),
    ]
    texts = [
        (corpus.random_text(rng, 40).replace("a", char), source)
        for char, source, n in specs
        for _ in range(n)
    ]
    docs = corpus.table(
        spark,
        [(doc_id, text, source, "en") for doc_id, (text, source) in enumerate(texts)],
        PAGES,
    )
    labels = corpus.table(
        spark, [(doc_id, doc_id >= 900) for doc_id in range(1500)], FLAWS
    )
    baseline, cotrained = (
        fit_quality(docs, labels, rounds=rounds) for rounds in (0, 2)
    )
    before, after = (
        model.score(docs.where("source = 'new'")).toPandas().p_junk.mean()
        for model in (baseline, cotrained)
    )
    assert after > 0.95 and after > before + 0.1
    assert min(cotrained.n_pseudo_labels.values()) > 500


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rng = random.Random(0)
    rows = [(*row, None, None) for row in corpus.make_edge_case_documents()]
    rows += [
        (
            100 + i,
            corpus.random_text(rng, 30).replace(" ", " " if i % 2 else "### "),
            "web",
            "en",
        )
        for i in range(300)
    ]
    labels = [(100 + i, i % 2 == 0) for i in range(300)]
    labels += [(100, False), (7, None), (None, True), (1, True), (-99, True)]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows, PAGES))
    model = fit_quality(
        docs, corpus.table(spark, labels, FLAWS), rounds=1, max_labelled=250
    )
    scored = tuples(model.score(docs).select("doc_id", "text", "score", "keep"))
    assert_same_rows([row[:2] for row in scored], [row[:2] for row in rows])
    assert all(score == 0 for _, text, score, _ in scored if not text)
    assert all(
        keep == doc_id % 2 for doc_id, *_, keep in scored if doc_id in range(100, 400)
    )
    assert_same_rows(
        tuples(model.filter(docs).select("doc_id", "text")),
        [row[:2] for row in scored if row[3]],
    )
    corpus.assert_conflicting_columns_preserved(model.filter(docs))


@pytest.mark.parametrize("rows", [[], [(1, "some words", "web", "en")]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    docs = corpus.table(spark, rows, PAGES)
    assert (
        tuples(fit_quality(docs, corpus.table(spark, [], FLAWS), rounds=1).filter(docs))
        == rows
    )
