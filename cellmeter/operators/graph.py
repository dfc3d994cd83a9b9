"""Iterative graph algorithms on edge tables with `source` and `target` columns.

Each iteration uses only joins and partially aggregated sums or minima, so a high-degree node's edges
never end up in a single task. Each iteration is checkpointed, which truncates the lineage and limits
recomputation after an executor is lost.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.measures import max_by_weight
from cellmeter.operators.groups import salt_bucket, with_group_aggregates
from cellmeter.storage import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)


def _symmetric_edges(first: str, second: str) -> Column:
    return F.stack(F.lit(2), first, second, second, first)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each centre's larger neighbours to the minimum of the centre and its neighbours."""
    neighbours = links.select(
        _symmetric_edges("node", "parent").alias("centre", "node")
    )
    return (
        with_group_aggregates(
            neighbours, ["centre"], "node", parent=F.min(F.least("centre", "node"))
        )
        .filter(F.col("node") > F.col("centre"))
        .withColumn("moved", F.col("parent") != F.col("centre"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its parents to the smallest parent."""
    is_min_parent = F.col("parent") == F.col("least")
    relinked = with_group_aggregates(
        links, ["node"], "centre", least=F.min("parent")
    ).select(
        F.when(is_min_parent, F.col("node")).otherwise(F.col("parent")).alias("node"),
        F.col("least").alias("parent"),
        (F.col("moved") | ~is_min_parent).alias("moved"),
    )
    return relinked.groupBy("node", "parent").agg(F.max("moved").alias("moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, the smallest node connected to it. Component roots are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which flatten even long chains in a few iterations. Every link points
    from a `node` to a smaller `parent`, and the algorithm has converged when no link has `moved`.
    """
    endpoints = [
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("parent"),
    ]
    checkpointer = IterationCheckpointer()
    links, _ = checkpointer.store(
        edges.filter(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )
    while True:
        links, metrics = checkpointer.store(
            _small_star(_large_star(links)), moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return links.select("node", F.col("parent").alias("component"))


def propagate_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate the `label` of seed nodes over undirected, weighted edges to every reachable node.

    In each breadth-first wave, unlabelled nodes take the label with the highest total `weight` among
    their labelled neighbours, breaking ties by smallest label. Returns `node`, `label` and `wave`,
    which is 0 for seeds.
    """
    links = edges.select(
        _symmetric_edges("source", "target").alias("voter", "node"), "weight"
    )
    non_seed_links = materialize(
        links.join(seeds, "node", "anti").withColumn("salt", salt_bucket("node"))
    )
    voters = materialize(
        non_seed_links.groupBy("voter").agg(F.collect_set("salt").alias("salts"))
    )
    waves = [seeds.select("node", "label", F.lit(0).alias("wave"))]
    for wave_no in count(1):
        # Only the latest wave has unlabelled neighbours, and its labelled neighbours are all in the last two waves.
        frontier = voters.join(
            waves[-1].select(F.col("node").alias("voter"), "label"), "voter"
        )
        votes = non_seed_links.join(
            frontier.withColumn("salt", F.explode("salts")), ["voter", "salt"]
        )
        label_weights = votes.groupBy("node", "label").agg(
            F.sum("weight").alias("weight")
        )
        best_labels = label_weights.groupBy("node").agg(
            max_by_weight(F.col("label"), F.col("weight")).alias("label")
        )
        new_labels = best_labels.join(
            reduce(DataFrame.unionByName, waves[-2:]), "node", "anti"
        )
        wave, metrics = materialize_with_metrics(
            new_labels.withColumn("wave", F.lit(wave_no)), nodes=F.count("*")
        )
        if not metrics["nodes"]:
            return reduce(DataFrame.unionByName, waves)
        waves.append(wave)
