"""Market basket analysis of the sites that a phone visits on the same day."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.flows import has_site, all_not_null, site
from cellmeter.functions.times import utc_day
from cellmeter.operators.groups import with_group_aggregates
from cellmeter.storage import materialize, materialize_with_metrics


def frequent_site_sets(
    records: DataFrame, min_baskets: int = 10, support_denominator: int = 500
) -> DataFrame:
    """Mine frequent itemsets of sites with parallel FP-growth.

    A basket is the set of sites a phone visits in one UTC day. An itemset must occur in at least `min_baskets`
    baskets and have support of at least 1 / `support_denominator`. Infrequent sites are dropped before baskets
    are collected, which caps even a pooled number's basket at `support_denominator` times the mean size.
    """
    basket_key = F.struct("phone", utc_day("started_at").alias("day")).alias("basket")
    valid_records = records.filter(all_not_null("phone", "started_at") & has_site())
    visits = materialize(
        valid_records.select(basket_key, site().alias("site")).distinct()
    )
    total_baskets = visits.select("basket").distinct().count()
    min_count = max(min_baskets, -(-total_baskets // support_denominator))
    frequent = with_group_aggregates(
        visits, ["site"], "basket", uses=F.count("*")
    ).filter(F.col("uses") >= min_count)
    basket_items = frequent.groupBy("basket").agg(F.collect_list("site").alias("items"))
    baskets, metrics = materialize_with_metrics(basket_items, count=F.count("*"))
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # FPGrowth rounds minSupport * basket count up, so subtract 0.5 to get exactly `min_count`.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(metrics["count"], min_count),
        numPartitions=num_partitions,
    )
    itemsets = materialize(
        fp_growth.fit(baskets).freqItemsets.withColumn(
            "support", F.col("freq") / max(total_baskets, 1)
        )
    )
    site_support = itemsets.filter(F.size("items") == 1).selectExpr(
        "items[0] AS site", "support AS own_support"
    )
    exploded = itemsets.select(
        F.array_join(F.sort_array("items"), "/").alias("site_set"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        "support",
        F.explode("items").alias("site"),
    )
    by_itemset = exploded.join(site_support, "site").groupBy(
        "site_set", "set_size", "basket_count", "support"
    )
    return by_itemset.agg((F.col("support") / F.product("own_support")).alias("lift"))
