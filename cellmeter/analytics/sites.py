"""Site analytics: traffic, errors, categories, audiences and centrality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.flows import flow_bytes, has_site, is_error, all_not_null, site
from cellmeter.functions.measures import max_by_weight, sum_or_zero, totals
from cellmeter.functions.text import null_if_empty
from cellmeter.operators.graph import propagate_labels
from cellmeter.operators.pagerank import pagerank
from cellmeter.operators.ranking import top_rows
from cellmeter.operators.similarity import most_similar_sets
from cellmeter.operators.timeline import find_transitions
from cellmeter.storage import materialize


def top_sites_per_category(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` sites by traffic in each category."""
    site_totals = (
        records.filter(has_site() & (F.col("category") != ""))
        .groupBy("category", site().alias("site"))
        .agg(
            F.sum(flow_bytes()).alias("total_flow"),
            F.count("*").alias("record_count"),
            F.count_distinct("phone").alias("phone_count"),
        )
    )
    top_sites = top_rows(
        site_totals, ["category"], [F.desc("total_flow"), "site"], top_n, "site_rank"
    )
    return top_sites.select(
        "category", "site_rank", "site", "total_flow", "record_count", "phone_count"
    )


def error_rates(records: DataFrame) -> DataFrame:
    """Compute each site's error rate, number of affected phones and most frequent error status."""
    outcomes = (
        records.filter(has_site() & all_not_null("status"))
        .groupBy(
            site().alias("site"),
            F.when(is_error(), F.col("status")).alias("error"),
            F.when(is_error(), F.col("phone")).alias("phone"),
        )
        .count()
        .groupingSets([["site", "error"], ["site", "phone"]], "site", "error", "phone")
        .agg(F.when(F.grouping("error") == 0, F.sum("count")).alias("rows"))
    )
    record_count = F.sum("rows")
    error_count = sum_or_zero(F.when(all_not_null("error"), F.col("rows")))
    return outcomes.groupBy("site").agg(
        record_count.alias("record_count"),
        error_count.alias("error_count"),
        (error_count / record_count).alias("error_rate"),
        F.count("phone").alias("affected_phones"),
        max_by_weight(F.col("error"), F.col("rows")).alias("top_error"),
    )


def _most_frequent_category() -> Column:
    """Return an aggregate expression for the category with the highest `record_count`, or null if there is none."""
    return max_by_weight(F.col("category"), F.col("record_count"))


def imputed_category_totals(records: DataFrame) -> DataFrame:
    """Sum traffic per category, imputing missing categories with the site's most frequent one.

    `origin` indicates whether a category was logged, imputed (`filled`) or is still unknown.
    """
    by_site = records.groupBy(
        site().alias("site"), null_if_empty(F.col("category")).alias("category")
    )
    counts = materialize(
        by_site.agg(
            F.count("*").alias("record_count"), F.sum(flow_bytes()).alias("total_flow")
        )
    )
    site_modes = (
        counts.filter(F.col("site") != "")
        .groupBy("site")
        .agg(_most_frequent_category().alias("usual"))
    )
    origin = (
        F.when(all_not_null("category"), "logged")
        .when(all_not_null("usual"), "filled")
        .otherwise("unknown")
    )
    return (
        counts.join(site_modes, "site", "left")
        .groupBy(
            F.coalesce("category", "usual", F.lit("")).alias("category"),
            origin.alias("origin"),
        )
        .agg(*totals("record_count", "total_flow"))
    )


def similar_sites(records: DataFrame, top_n: int = 5, min_shared: int = 3) -> DataFrame:
    """Find the `top_n` most similar sites for each site, by exact set similarity of the phones that visit them."""
    audiences = records.filter(has_site() & all_not_null("phone")).select(
        site().alias("owner"), F.col("phone").alias("member")
    )
    return most_similar_sets(audiences, top_n, min_shared).toDF(
        "site", "other_site", "similar_rank", "shared_phones", "similarity"
    )


def _filter_valid_visits(records: DataFrame) -> DataFrame:
    return records.filter(has_site() & all_not_null("phone", "started_at"))


def _build_browsing_edges(records: DataFrame) -> DataFrame:
    return (
        find_transitions(_filter_valid_visits(records), site())
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def site_rank(records: DataFrame) -> DataFrame:
    """Score sites by PageRank over the graph of site-to-site transitions."""
    edges = materialize(_build_browsing_edges(records))
    scores = pagerank(
        _filter_valid_visits(records).select(site().alias("node")).distinct(), edges
    )
    in_weights = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return (
        scores.join(in_weights, "node", "left")
        .fillna({"in_weight": 0})
        .withColumnRenamed("node", "site")
    )


def propagate_categories(records: DataFrame) -> DataFrame:
    """Infer categories for uncategorized sites by label propagation over the browsing graph."""
    by_site = _filter_valid_visits(records).groupBy(
        site().alias("site"), null_if_empty(F.col("category")).alias("category")
    )
    counts = by_site.agg(F.count("*").alias("record_count"))
    sites = materialize(
        counts.groupBy(F.col("site").alias("node")).agg(
            _most_frequent_category().alias("label")
        )
    )
    labels = propagate_labels(
        sites.filter(all_not_null("label")), _build_browsing_edges(records)
    )
    return (
        sites.select("node")
        .join(labels, "node", "left")
        .toDF("site", "category", "label_round")
    )
