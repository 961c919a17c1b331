"""Tests for URL parsing, rule matching and host reputation shrinkage. All hosts are synthetic."""

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import assert_same_rows, session_settings, tuples
from wardcast.llm import queries, urls

OUTCOME_SCHEMA = "url string, bad boolean"


def make_outcomes(counts):
    return [
        (f"http://{host}/{page}", page < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for page in range(n_pages)
    ]


def test_edge_case_urls_are_parsed_and_match_longest_rule(spark):
    long_path = "/es/" + "x" * 200_000
    expected = [
        (
            "HTTP://WWW.Example.COM/en/A?x=1",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/#/x",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/fr/y://com/", "net", "/fr/y://com/", "net/fr/", "block"),
        ("http://É.net:80/es/\n", "É.net:80", "/es/\n", None, "allow"),
        (f"http://b.net{long_path}", "b.net", long_path, "net/es/", "block"),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.net/es/", "://")
        ],
    ]
    pages_df = corpus.with_conflicting_columns(
        corpus.table(
            spark, [(row[0], "old") for row in expected], "url string, Host string"
        )
    )
    verdicts_df = urls.filter_urls(
        pages_df, corpus.table(spark, [], OUTCOME_SCHEMA), queries.URL_RULES
    )
    assert_same_rows(
        tuples(verdicts_df.select("url", "host", "path", "rule", "verdict")), expected
    )
    corpus.assert_conflicting_columns_preserved(verdicts_df)


def test_reputation_shrinks_toward_related_hosts_when_labels_are_sparse(spark):
    rng = np.random.default_rng(0)
    counts = {
        f"{host}.site{site}.co.uk": (rng.binomial(20, 0.05), 20)
        for site in range(200)
        for host in "abc"
    }
    counts |= {
        f"{host}.spam{suffix}.co.uk": (19, 20)
        for suffix in ("", *range(20))
        for host in "abcdefghij"
    }
    counts |= {
        "unlucky.site0.co.uk": (1, 1),
        "honest.spam.co.uk": (10, 3000),
        "hacked.site1.co.uk": (60, 60),
    }
    expected = {
        "new.spam.co.uk": "block",
        "user@A.spam.co.uk.:8080": "block",
        "honest.spam.co.uk": "allow",
        "listed.spam.co.uk": "allow",
        "unlucky.site0.co.uk": "allow",
        "hacked.site1.co.uk": "block",
        "new.co.uk": "allow",
        "10.0.0.1": "allow",
    }
    pages_df = corpus.table(
        spark,
        [(host, f"https://{host}/") for host in expected],
        "name string, url string",
    )
    labelled_df = corpus.table(
        spark, [*make_outcomes(counts), (None, None)], OUTCOME_SCHEMA
    )
    with session_settings(spark, corpus.NO_BROADCAST):
        actual = urls.filter_urls(
            pages_df, labelled_df, [urls.Rule(urls.ALLOW, "listed.spam.co.uk", "/")]
        ).collect()
    assert {row.name: row.verdict for row in actual} == expected
    assert all(0 < row.bad_share_bound < row.bad_share < 1 for row in actual)


def test_shrinkage_recovers_prior_and_outperforms_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 6, 1500)
    counts = {
        f"h{i}.one.org": (n_bad, 6)
        for i, n_bad in enumerate(rng.binomial(6, true_rates).tolist())
    }
    reputation_df = urls.host_reputation(
        corpus.table(spark, make_outcomes(counts), OUTCOME_SCHEMA)
    )
    assert urls.estimate_prior_strength(
        reputation_df, "site", "domain"
    ) == pytest.approx(8, rel=0.25)
    estimates = reputation_df.toPandas().set_index("site").loc[list(counts)]
    assert np.mean((estimates.bad_share - true_rates) ** 2) < 0.5 * np.mean(
        (estimates.bad / estimates.n - true_rates) ** 2
    )
    assert 0.9 < np.mean(estimates.bad_share_bound < true_rates) < 0.99


def test_url_verdicts_classifies_every_page_using_labels(spark, small_dir):
    verdicts_pdf = queries.url_verdicts(spark, small_dir).toPandas()
    assert_same_rows(
        zip(verdicts_pdf.page_id),
        corpus.read_sample_rows(small_dir, "pages", "page_id"),
    )
    assert (
        set(verdicts_pdf.verdict) == {"allow", "block"}
        and 0.05 < verdicts_pdf.bad_share.mean() < 0.4
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus.table(spark, [], OUTCOME_SCHEMA)
    assert urls.filter_urls(empty_df, empty_df).count() == 0
