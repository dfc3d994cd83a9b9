"""Filter URLs with explicit rules, falling back to empirical-Bayes host reputation.

The model is hierarchical: a host's bad-page rate has a beta prior centred on its registered domain's rate,
the domain's on its suffix's, and the suffix's on the global rate. Prior strength at each level is estimated with
Kleinman's (1973) method of moments. A host is blocked only when the lower bound of its posterior exceeds the
threshold, so a few bad pages are not enough to block it, and a new host inherits its domain's reputation.

Uses only built-in DataFrame functions. Pages are pre-aggregated per host before any shuffle, and the results
are attached to pages with a salted join.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.columns import (
    ascii_lower,
    text_or_empty,
    with_derived_columns,
    with_lookup,
)
from cellmeter.operators.groups import salt_bucket
from cellmeter.storage import materialize

# Common two-label public suffixes. For a production crawl, pass the full Public Suffix List.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "org.uk",
)
# Keywords that indicate gambling, pharmacy and adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "viagra",
    "xxx",
)
MAX_BAD_RATE = 0.5
# Standard deviations between the posterior mean and its lower bound (about 95%, one-sided).
LOWER_BOUND_Z_SCORE = 1.645
# Minimum and maximum prior strength, in pages. The default applies when dispersion cannot be estimated.
PRIOR_PAGES = (1.0, 1000.0)
DEFAULT_PRIOR_PAGES = 10.0


class Rule(NamedTuple):
    """An allow or block `verdict` for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url_col: str = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no host."""
    return ascii_lower(F.regexp_extract(text_or_empty(url_col), r"://([^/?#]*)", 1))


def extract_path(url_col: str = "url") -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if the URL has no `://`."""
    return F.regexp_extract(text_or_empty(url_col), r"://[^/?#]*([^?#]*)", 1)


def mentions_spam(
    html_col: str = "html", keywords: Sequence[str] = SPAM_WORDS
) -> Column:
    """Return a weak label for unlabelled pages: true if any keyword appears as a whole word, null for null HTML."""
    first_chars = "".join(sorted({word[0] for word in keywords}))
    tail_pattern = "|".join(rf"(?<=\Q{word[0]}\E)\Q{word[1:]}\E" for word in keywords)
    return F.col(html_col).rlike(
        rf"(?i)[\Q{first_chars}\E](?<!\p{{L}}.)(?:{tail_pattern})(?!\p{{L}})"
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
            reverse=True,
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_domain_and_suffix(
    hosts: DataFrame, multi_label_suffixes: Sequence[str]
) -> DataFrame:
    """Add `domain` and `suffix`, ignoring userinfo, port and any trailing dot. An IP address is its own domain."""
    hostname = F.regexp_replace("host", r"(?s)\A.*@|\.?(?::\d*)?\z", "")
    lengths = sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}, reverse=True
    )
    matched_lengths = [
        F.when(
            F.substring_index(hostname, ".", -length).isin(*multi_label_suffixes),
            length,
        )
        for length in lengths
    ]
    is_ip_address = hostname.rlike(r"\A(?:[\d.]++|\[.*)\z")
    return hosts.withColumns(
        {"name": hostname, "labels": F.coalesce(*matched_lengths, F.lit(1))}
    ).select(
        *hosts.columns,
        F.when(is_ip_address, hostname)
        .otherwise(F.expr("substring_index(name, '.', -labels - 1)"))
        .alias("domain"),
        F.when(is_ip_address, "")
        .otherwise(F.expr("substring_index(name, '.', -labels)"))
        .alias("suffix"),
        F.lit("").alias("root"),
    )


def _estimate_prior_strength(children: DataFrame, parent_col: str) -> float:
    """Estimate the strength of the parent's prior, in pages, from the overdispersion of sibling rates."""
    parent_stats = (
        children.filter("judged > 0")
        .groupBy(parent_col)
        .agg(
            F.expr("count(*) - 1 AS freedom"),
            F.expr("sum(bad) / sum(judged) * (1 - sum(bad) / sum(judged)) AS variance"),
            F.expr(
                "sum(bad * bad / judged) - sum(bad) * sum(bad) / sum(judged) AS scatter"
            ),
            F.expr("sum(judged) - sum(judged * judged) / sum(judged) AS weight"),
        )
    )
    excess_dispersion, scale = (
        parent_stats.filter("freedom > 0")
        .selectExpr(
            "sum(scatter - variance * freedom)", "sum(variance * (weight - freedom))"
        )
        .first()
    )
    if scale is None or scale < 1e-9:
        return DEFAULT_PRIOR_PAGES
    min_strength, max_strength = PRIOR_PAGES
    return (
        min(max(scale / excess_dispersion - 1, min_strength), max_strength)
        if excess_dispersion > 0
        else max_strength
    )


def _with_posterior_rate(children: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the posterior `bad_rate` and its effective sample size, `pages`, from `bad` and `judged` at `levels[0]`."""
    level, *parent_levels = levels
    if not parent_levels:
        return children.selectExpr(
            "*", "(bad + 1) / (judged + 2) AS bad_rate", "judged + 2 AS pages"
        )
    prior_strength = _estimate_prior_strength(children, parent_levels[0])
    # Cap each child's contribution to its parent at about `prior_strength` pages, regardless of its size.
    discount = (prior_strength + 1) / (prior_strength + F.col("judged"))
    salted = children.withColumn("parent_salt", salt_bucket(level))
    parents = salted.groupBy(*parent_levels).agg(
        *[F.sum(F.col(name) * discount).alias(name) for name in ("bad", "judged")],
        F.collect_set("parent_salt").alias("salts"),
    )
    priors = _with_posterior_rate(materialize(parents), parent_levels).select(
        *parent_levels,
        F.explode("salts").alias("parent_salt"),
        F.col("bad_rate").alias("prior_rate"),
    )
    effective_pages = F.col("judged") + prior_strength
    bad_rate = (F.col("bad") + F.col("prior_rate") * prior_strength) / effective_pages
    return salted.join(priors, [*parent_levels, "parent_salt"]).select(
        *children.columns, bad_rate.alias("bad_rate"), effective_pages.alias("pages")
    )


def host_reputation(
    pages: DataFrame,
    is_bad: Column,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return each `host` with its `domain`, `suffix`, `judged` and `bad` counts, posterior `bad_rate` and `lower_bound`.

    `is_bad` is each page's label, or null if unknown. Pages are not deduplicated before counting. `salts`
    lists the distinct values of `salt_bucket("page_id", "url")` among the host's pages.
    """
    page_labels = pages.select(
        extract_host().alias("host"),
        is_bad.alias("is_bad"),
        salt_bucket("page_id", "url").alias("salt"),
    )
    hosts = page_labels.groupBy("host").agg(
        F.count("is_bad").cast("double").alias("judged"),
        F.count_if("is_bad").cast("double").alias("bad"),
        F.collect_set("salt").alias("salts"),
    )
    posteriors = _with_posterior_rate(
        materialize(_with_domain_and_suffix(hosts, multi_label_suffixes)),
        ["host", "domain", "suffix", "root"],
    )
    stddev = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("pages") + 1))
    lower_bound = F.greatest(
        F.col("bad_rate") - LOWER_BOUND_Z_SCORE * stddev, F.lit(0.0)
    )
    return posteriors.withColumn("lower_bound", lower_bound).drop("root", "pages")


def with_verdicts(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, the host's `bad_rate` and `lower_bound`, the matching `rule` and a `verdict` to each page.

    The matching rule with the longest host plus path takes precedence; ties prefer the longer host, then
    block. If no rule matches, `rule` is null and the page is blocked if `lower_bound` exceeds `max_bad_rate`.
    Null URLs and URLs without `://` get an empty host, which is scored like any other. If no pages are
    labelled, the default threshold blocks nothing. Existing columns with the same names are overwritten.
    """
    salted_reputation = host_reputation(pages, is_bad, multi_label_suffixes).withColumn(
        "salt", F.explode("salts")
    )
    reputation_lookup = materialize(
        salted_reputation.select(
            F.struct("host", "salt").alias("key"), "bad_rate", "lower_bound"
        )
    )
    parsed = pages.withColumns({"host": extract_host(), "path": extract_path()})
    join_key = F.struct("host", salt_bucket("page_id", "url").alias("salt"))
    scored = with_lookup(
        parsed,
        join_key,
        reputation_lookup,
        lambda match: {"bad_rate": match.bad_rate, "lower_bound": match.lower_bound},
    )
    reputation_verdict = F.when(F.col("lower_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return with_derived_columns(
        scored,
        _longest_matching_rule(rules, F.col("host"), F.col("path")),
        lambda match: {
            "rule": match.rule,
            "verdict": F.coalesce(match.verdict, reputation_verdict),
        },
    )
