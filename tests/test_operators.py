"""Test generic operators against pure Python references on inputs spanning multiple tasks and partitions."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from cellmeter.operators import graph, pagerank, ranking
from cellmeter.operators.similarity import most_similar_sets
from tests import brute_force
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

EDGE_SCHEMA = "source long, target long, weight long"


def test_running_sums_accumulate_across_partitions(spark):
    rng = random.Random(1)
    groups = {
        "hot": [rng.randrange(-5, 9) for _ in range(500)],
        "one": [3],
        "two": [0, -1],
    }
    rows = [
        (key, i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, ["key", "no", "value"])
    result_df = ranking.running_sums(df, ["key"], ["no"], sum=F.col("value"))
    expected = [
        (key, i, running_sum, sum(values))
        for key, values in groups.items()
        for i, running_sum in enumerate(accumulate(values))
    ]
    assert_same_rows(result_df.select("key", "no", "sum", "sum_overall"), expected)


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain_nodes = random.Random(2).sample(range(300), 300)
    star_edges = [(1099, leaf) for leaf in range(1000, 1099)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *pairwise([2000, 2001, 2002, 2000]),
        (7, 7),
    ]
    components = graph.connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    expected = [
        (node, node // 1000 * 1000)
        for node in {endpoint for edge in edges for endpoint in edge}
        if node % 1000
    ]
    assert_same_rows(components, expected)


def test_pagerank_converges_with_cycles_spider_traps_dangling_nodes_and_sharded_hub(
    spark, monkeypatch
):
    monkeypatch.setattr(pagerank, "EDGES_PER_RELAY", 2)
    edges = [
        (0, 1, 1),
        (1, 0, 5),
        (2, 0, 1),
        (2, 3, 3),
        (4, 5, 1),
        (5, 6, 1),
        (6, 4, 1),
        (7, 4, 2),
    ]
    edges += [(7, target, 1) for target in (0, 1, 2, 3, 5, 6)]
    scores = pagerank.pagerank(
        spark.range(9).toDF("node"), spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    assert_same_rows(
        scores,
        list(brute_force.pagerank(list(range(9)), edges).items()),
        tolerance=1e-8,
    )


def test_pagerank_converges_on_chain_requiring_multiple_passes(spark):
    edges = [(node, node + 1, 1) for node in range(20)] + [
        (node, 0, 1) for node in range(21, 200)
    ]
    scores = pagerank.pagerank(
        spark.range(200).toDF("node"), spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    assert_same_rows(
        scores,
        list(brute_force.pagerank(list(range(200)), edges).items()),
        tolerance=1e-8,
    )


def test_label_propagation_matches_reference_over_multiple_iterations(spark):
    rng = random.Random(3)
    edges = [
        (rng.randrange(120), rng.randrange(120), rng.randrange(1, 3))
        for _ in range(170)
    ]
    seeds = {0: "b", 1: "a", 2: "c", 3: "a", 500: "alone"}
    seeds_df = spark.createDataFrame(seeds.items(), ["node", "label"])
    result_df = graph.propagate_labels(
        seeds_df, spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    expected = brute_force.spread_labels(seeds, edges)
    assert max(iteration for _, iteration in expected.values()) >= 4
    assert_same_rows(
        result_df, [(node, *assignment) for node, assignment in expected.items()]
    )


@pytest.mark.parametrize(
    ("hub_width", "max_hubs"),
    [(2, 40), (2, 1024), (1, 1024), (25, 1024), (1000, 1024)],
    ids=[
        "more hubs than mask bits",
        "two mask words",
        "only hubs",
        "a few hubs",
        "no hubs",
    ],
)
def test_most_similar_sets_are_exact_regardless_of_hub_count(
    spark, monkeypatch, hub_width, max_hubs
):
    monkeypatch.setattr("cellmeter.operators.similarity.MAX_HUBS", max_hubs)
    rng = random.Random(4)
    members_by_owner = defaultdict(set)
    for member, owner_count in enumerate(
        [90, 80, 70, 60, 50, 40] + [rng.randrange(1, 7) for _ in range(130)]
    ):
        for owner in rng.sample(range(100 if owner_count > 10 else 60), owner_count):
            members_by_owner[owner].add(f"m{member}")
    expected = []
    for owner, members in members_by_owner.items():
        candidates = sorted(
            (
                -len(members & other_members) / len(members | other_members),
                other_owner,
                len(members & other_members),
            )
            for other_owner, other_members in members_by_owner.items()
            if other_owner != owner and len(members & other_members) >= 3
        )
        for rank, (negated_similarity, other_owner, shared_count) in enumerate(
            candidates[:5], 1
        ):
            expected.append(
                (owner, other_owner, rank, shared_count, -negated_similarity)
            )
    rows = [
        (owner, member)
        for owner, members in members_by_owner.items()
        for member in members
    ]
    assert_same_rows(
        most_similar_sets(
            spark.createDataFrame(rows * 2, ["owner", "member"]), 5, 3, hub_width
        ),
        expected,
    )
