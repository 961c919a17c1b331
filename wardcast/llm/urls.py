"""URL filtering by allow/block rules, falling back to host reputation when no rule matches.

Reputation is an empirical-Bayes estimate of a host's share of bad pages. The model is hierarchical: host shares
are beta-distributed around their domain's, domain shares around their suffix's, and suffix shares around the whole
crawl's. The estimate for a host with few labelled pages therefore comes mostly from related hosts.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    when,
)

from wardcast.functions.literals import array_literal
from wardcast.llm.columns import lower_ascii, pack_row, unpack_row
from wardcast.operators.joins import join_skew_aware
from wardcast.runtime import checkpoint_as_parquet

ALLOW, BLOCK = "allow", "block"
LEVELS = ("site", "domain", "suffix", "crawl")
# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = tuple(
    "ac.uk co.in co.jp co.nz co.uk co.za com.au com.br com.cn com.mx org.uk".split()
)
# Prior strength bounds, as pseudo-counts of pages. The default applies when there is too little data to estimate it.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 100.0


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no host."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound`` to rows with a ``url``.

    The longest matching rule applies; ties prefer the longer host, then block over allow. If no rule matches, a
    page is blocked when its host's share of bad pages exceeds ``max_bad_share`` at the given confidence level.
    ``outcomes`` has a ``url`` and a ``bad`` label; every row with a non-null label counts as one observation.

    Each input row is returned exactly once. Null and malformed URLs are grouped under the empty host. If there are
    no outcomes, only rules can block. Input columns with the same names as the output columns are overwritten.
    """
    rows = pages.select(
        pack_row(),
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    rows = rows.withColumns(
        {"site": _normalize_host(col("host")), "fitting": _longest_matching_rule(rules)}
    )
    all_urls = outcomes.select("url", "bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    reputation = host_reputation(all_urls, confidence, suffixes).select(
        "site", "bad_share", "bad_share_bound"
    )
    scored = join_skew_aware(
        rows,
        checkpoint_as_parquet(reputation, "reputation"),
        ["site"],
        "left",
        spread_by="path",
    )
    reputation_verdict = when(col("bad_share_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": concat("fitting.host", "fitting.path"),
        "verdict": coalesce("fitting.verdict", reputation_verdict),
        "bad_share": col("bad_share"),
        "bad_share_bound": col("bad_share_bound"),
    }
    return unpack_row(scored, output_columns)


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior ``bad_share`` and its lower bound for each ``site`` (a host without user and port).

    Counts of labelled (``n``) and ``bad`` pages are aggregated up the hierarchy, and priors are propagated down.
    Each child's own contribution is subtracted from its prior to avoid double counting. The bound is the Wilson
    approximation to the quantile of the beta posterior.
    """
    site = col("site")
    counts = outcomes.groupBy(_normalize_host(url_host(col("url"))).alias("site")).agg(
        count("bad").cast("double").alias("n"),
        count_if(col("bad").cast("boolean")).cast("double").alias("bad"),
    )
    labels = lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        labels = when(
            substring_index(site, ".", -n_labels).isin(list(suffixes)), n_labels
        ).otherwise(labels)
    sites = counts.withColumns(
        {"labels": labels, "numeric": site.rlike(r"^([\d.]+|\[.*\])$")}
    ).selectExpr(
        "site",
        "if(numeric, site, substring_index(site, '.', -labels - 1)) AS domain",
        "if(numeric, '', substring_index(site, '.', -labels)) AS suffix",
        "'' AS crawl",
        "n",
        "bad",
    )
    sites = checkpoint_as_parquet(sites, "sites")

    z = NormalDist().inv_cdf(confidence)
    n = col("posterior_n")
    share = expr("posterior_bad / posterior_n")
    margin = z * sqrt(n * share * (1 - share) + z * z / 4)
    lower_bound = (n * share + z * z / 2 - margin) / (n + z * z)
    return _with_posterior(sites, sites, LEVELS).select(
        *LEVELS[:-1],
        "n",
        "bad",
        share.alias("bad_share"),
        lower_bound.alias("bad_share_bound"),
    )


def estimate_prior_strength(sites: DataFrame, child: str, parent: str) -> float:
    """Estimate the strength of the parent-level prior, as a pseudo-count of pages, by the method of moments.

    A child's weight saturates as its page count grows (Kleinman, 1973), so one very large host cannot dominate.
    """
    children = (
        sites.filter("n > 0")
        .groupBy(parent, child)
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    )
    children = children.selectExpr(
        parent, "n", "bad / n AS p", f"n / (n + {DEFAULT_STRENGTH}) AS w"
    )
    parent_stats = children.groupBy(parent).agg(
        expr("count(*) - 1 AS siblings"),
        expr("sum(w * p * p) - sum(w * p) * sum(w * p) / sum(w) AS scatter"),
        expr("sum(w) - sum(w * w) / sum(w) AS scatter_per_between"),
        expr("sum(w / n) - sum(w * w / n) / sum(w) AS scatter_per_within"),
        expr("sum(w * p * (1 - p)) AS noise"),
        expr("sum(w * (n - 1) / n) AS noise_per_within"),
    )
    totals = parent_stats.agg(
        *[F.sum(name).alias(name) for name in parent_stats.columns[1:]]
    ).first()
    if not totals.siblings or not totals.noise_per_within:
        return DEFAULT_STRENGTH
    within_var = totals.noise / totals.noise_per_within
    between_var = (
        totals.scatter - totals.scatter_per_within * within_var
    ) / totals.scatter_per_between
    return (
        MAX_STRENGTH
        if between_var * MAX_STRENGTH <= within_var
        else max(within_var / between_var, MIN_STRENGTH)
    )


def _with_posterior(
    counts: DataFrame, sites: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Add ``posterior_n`` and ``posterior_bad`` to the counts for ``levels[0]``. The root uses a uniform prior."""
    if len(levels) == 1:
        return counts.withColumns(
            {"posterior_n": col("n") + 2, "posterior_bad": col("bad") + 1}
        )
    child, parent = levels[:2]
    strength = estimate_prior_strength(sites, child, parent)

    def discount(n: Column) -> Column:
        """Return the factor that keeps the effective count passed between levels below ``strength``."""
        return strength / (strength + n)

    contributions = {name: col(name) * discount(col("n")) for name in ("n", "bad")}
    parents = counts.groupBy(*levels[1:]).agg(
        *[F.sum(value).alias(name) for name, value in contributions.items()]
    )
    parents = _with_posterior(parents, sites, levels[1:]).select(
        parent, "posterior_n", "posterior_bad"
    )
    prior = {
        name: col(f"posterior_{name}") - value for name, value in contributions.items()
    }
    return join_skew_aware(
        counts, checkpoint_as_parquet(parents, parent), [parent], spread_by=child
    ).withColumns(
        {
            f"posterior_{name}": col(name) + value * discount(prior["n"])
            for name, value in prior.items()
        }
    )


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is '{ALLOW}' or '{BLOCK}'")
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_array = array_literal(
        map(Rule._asdict, ranked), "struct<verdict: string, host: string, path: string>"
    )

    def matches_url(rule: Column) -> Column:
        dotted_host = concat(lit("."), "host")
        dotted_rule = concat(lit("."), rule["host"])
        return dotted_host.endswith(dotted_rule) & col("path").startswith(rule["path"])

    return get(F.filter(rule_array, matches_url), 0)
