"""Queries over the sites that phones visit.

A site is a record's host up to its first slash, with ASCII letters lowercased.
"""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.analytics import baskets, sites
from cellmeter.sources.tables import flow_records


def top_sites_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten sites by traffic in each category.

    One row per `category` and `site_rank` from 1 to 10, with the site's `total_flow`, `record_count`
    and `phone_count` in that category. Ties are broken by ascending `site`.
    """
    return sites.top_sites_per_category(flow_records(spark, data_dir))


def site_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's error rate, most frequent error status and number of affected phones.

    One row per `site`. `error_rate` is `error_count` (status 400 or above) over `record_count` (records with
    a status). `affected_phones` counts the phones with errors, and `top_error` is the most frequent error status.
    """
    return sites.error_rates(flow_records(spark, data_dir))


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum traffic per category after imputing missing categories with each site's most frequent one.

    One row per `category` and `origin`, with `record_count` and `total_flow`. The origin is "logged" if
    the record had a category, "filled" if it was imputed from the site, and otherwise "unknown", with
    an empty category.
    """
    return sites.imputed_category_totals(flow_records(spark, data_dir))


def similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar sites for each site, based on the phones that visit them.

    A pair qualifies if it has at least three `shared_phones`. `similarity` is the Jaccard similarity of
    the two sets of phones. One row per `site` and `other_site` with a `similar_rank` up to 5,
    with ties broken by ascending name. The result is exact.
    """
    return sites.similar_sites(flow_records(spark, data_dir))


def site_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by centrality in the browsing graph, to guide caching and peering decisions.

    Each transition of a phone from one site to another within 30 minutes adds 1 to the edge weight. One
    row per `site`: `score` is its PageRank with damping 0.85, and `in_weight` counts its incoming transitions.
    """
    return sites.site_rank(flow_records(spark, data_dir))


def propagate_site_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer categories for unlabelled sites by label propagation from the sites visited before and after.

    One row per `site`. For `label_round` 0, `category` is the site's most frequently logged category. For
    round 1, it is the category with the most transitions to or from round 0 sites, and so on for later
    rounds. Both are null for a site with no path to a labelled site.
    """
    return sites.propagate_categories(flow_records(spark, data_dir))


def frequent_site_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of sites that a phone visits on the same day, to choose data plan bundles.

    One row per slash-separated `site_set` that occurs in at least ten daily baskets and at least 1 in 500.
    `support` is its share of all baskets, and `lift` divides that by the product of each site's own support.
    """
    return baskets.frequent_site_sets(flow_records(spark, data_dir))
