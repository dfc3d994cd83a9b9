"""Tests that compare the iterative site graph queries with in-memory reference implementations."""

import pytest

from cellmeter.queries.sites import propagate_site_categories, site_rank
from tests import brute_force
from tests.support import assert_same_rows, query_with_shared_views

VISITS = "FROM flows WHERE phone IS NOT NULL AND started_at IS NOT NULL AND site <> ''"


@pytest.fixture(scope="session")
def sites(duck):
    return [
        site
        for (site,) in query_with_shared_views(duck, f"SELECT DISTINCT site {VISITS}")
    ]


@pytest.fixture(scope="session")
def edges(duck):
    return query_with_shared_views(
        duck,
        f"""
        SELECT source, site, count(*)
        FROM (
            SELECT lag(site) OVER w AS source, site, started_at - lag(started_at) OVER w AS pause
            {VISITS}
            WINDOW w AS (PARTITION BY phone ORDER BY started_at, flow_id, received_at)
        )
        WHERE source <> site AND pause <= INTERVAL 30 MINUTE
        GROUP BY ALL
        """,
    )


def test_site_rank(spark, data_dir, sites, edges):
    in_weights = dict.fromkeys(sites, 0)
    for _, target, weight in edges:
        in_weights[target] += weight
    expected = [
        (site, score, in_weights[site])
        for site, score in brute_force.pagerank(sites, edges).items()
    ]
    assert_same_rows(site_rank(spark, data_dir), expected, tolerance=1e-8)


def test_propagate_site_categories(spark, data_dir, duck, sites, edges):
    seeds = query_with_shared_views(
        duck,
        f"""
        SELECT site, category {VISITS} AND category <> ''
        GROUP BY site, category
        QUALIFY row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, category) = 1
        """,
    )
    labels = brute_force.spread_labels(dict(seeds), edges)
    expected = [(site, *labels.get(site, (None, None))) for site in sites]
    assert_same_rows(propagate_site_categories(spark, data_dir), expected)
