import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmeter.llm import queries
from cellmeter.llm.url_filter import Rule, host_reputation, mentions_spam, with_verdicts
from tests.llm import brute_force
from tests.llm.support import (
    assert_no_python,
    assert_extra_columns_preserved,
    create_df,
    read_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABELED_PAGE_SCHEMA = "page_id bigint, url string, is_bad boolean"


def create_labeled_pages(spark, counts_by_host):
    """Create a pages DataFrame from a mapping of host to (bad, good, unlabeled) page counts."""
    host_labels = [
        (host, label)
        for host, counts in counts_by_host.items()
        for label, count in zip((True, False, None), counts)
        for _ in range(count)
    ]
    return create_df(
        spark,
        [
            (page_id, f"https://{host}/", label)
            for page_id, (host, label) in enumerate(host_labels)
        ],
        LABELED_PAGE_SCHEMA,
    )


def expected_rule(page_id, url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = brute_force.ascii_lower(host)
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules,
        key=lambda candidate: len(candidate.host + candidate.path),
        default=None,
    )
    return page_id, host, path, rule and rule.host + rule.path, rule and rule.verdict


def test_query_applies_url_rules(spark, corpus):
    actual = queries.url_verdicts(spark, corpus).collect()
    expected = [
        expected_rule(*row) for row in read_table(corpus, "pages", "page_id", "url")
    ]
    assert_same_rows([(*row[:4], row.rule and row.verdict) for row in actual], expected)
    for row in actual:
        assert (row.bad_rate > 0.5) == bool(re.search("casino|bets|pills", row.host))
        assert row.rule or row.verdict == (
            "block" if row.lower_bound > 0.5 else "allow"
        )


def test_handles_edge_case_urls(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/x?y#z",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://É.com?to=http://x.com/de/", "É.com", "", None, "allow"),
        ("http://user@x.com:80/de/", "user@x.com:80", "/de/", None, "allow"),
        (
            "a\n://com/de/\n" + "x" * 200_000,
            "com",
            "/de/\n" + "x" * 200_000,
            "com/de/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_df(
            spark, [(None, case[0], None) for case in cases * 2], LABELED_PAGE_SCHEMA
        ),
        "host",
        "verdict",
    )
    verdicts_df = with_verdicts(pages_df, F.col("is_bad"), queries.URL_RULES)
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), cases * 2
    )
    assert_extra_columns_preserved(verdicts_df)
    assert_no_python(verdicts_df)


def test_host_rates_shrink_towards_domain_prior(spark, many_tasks):
    counts_by_host = {f"{name}.spam.co.uk": (29, 1, 0) for name in "abcdef"} | {
        f"{name}.fine.co.uk": (1, 29, 0) for name in "abcdef"
    }
    counts_by_host |= {
        "new.spam.co.uk": (0, 0, 2),
        "new.fine.co.uk": (0, 0, 2),
        "unlucky.fine.co.uk": (1, 0, 0),
        "hacked.fine.co.uk": (3000, 100, 0),
        "a.ruled.net": (50, 0, 0),
    }
    verdicts_df = with_verdicts(
        create_labeled_pages(spark, counts_by_host),
        F.col("is_bad"),
        [Rule("allow", "ruled.net")],
    )
    blocked_hosts = {
        row.host
        for row in verdicts_df.filter("verdict = 'block'")
        .select("host")
        .distinct()
        .collect()
    }
    assert blocked_hosts == {host for host in counts_by_host if ".spam." in host} | {
        "hacked.fine.co.uk"
    }


def test_shrinkage_reduces_mse_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_means = enumerate(rng.beta(2, 4, 30))
    true_rates = {
        f"h{host}.d{domain}.com": rng.beta(15 * mean, 15 * (1 - mean))
        for domain, mean in domain_means
        for host in range(15)
    }
    bad_counts = {host: int(rng.binomial(6, rate)) for host, rate in true_rates.items()}
    reputations = host_reputation(
        create_labeled_pages(
            spark,
            {
                host: (bad_count, 6 - bad_count, 0)
                for host, bad_count in bad_counts.items()
            },
        ),
        F.col("is_bad"),
    ).collect()
    shrinkage_mse, raw_mse = np.mean(
        [
            (
                (row.bad_rate - true_rates[row.host]) ** 2,
                (row.bad / 6 - true_rates[row.host]) ** 2,
            )
            for row in reputations
        ],
        axis=0,
    )
    assert shrinkage_mse < 0.5 * raw_mse
    assert np.mean(
        [row.lower_bound <= true_rates[row.host] for row in reputations]
    ) == pytest.approx(0.95, abs=0.04)


def test_extracts_registered_domain_and_suffix(spark):
    expected = [
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("me@www.shop.com.:8080", "shop.com", "com"),
        ("192.0.2.7:80", "192.0.2.7", ""),
        ("[2001:db8::1]", "[2001:db8::1]", ""),
        ("localhost", "localhost", "localhost"),
    ]
    reputation_df = host_reputation(
        create_labeled_pages(spark, {row[0]: (0, 1, 0) for row in expected}),
        F.col("is_bad"),
    )
    assert_same_rows(reputation_df.select("host", "domain", "suffix"), expected)


def test_spam_terms_match_whole_words_only(spark):
    cases = [
        ("<b>CASINO</b>", True),
        ("free-bets.example", True),
        ("alphabets spills casinos", False),
        ("", False),
        (None, None),
    ]
    assert_same_rows(
        create_df(spark, cases, "html string").select("html", mentions_spam()), cases
    )
