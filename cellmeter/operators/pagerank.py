"""PageRank over a table of weighted edges.

Teleportation and transitions from dangling nodes are uniform over all nodes. The scores can therefore
be computed, up to scale, by residual propagation: every node starts with the same mass and pushes a
damped share of what it receives along its edges. The state is each node's accumulated `score` and its
residual, `due`, which converges to zero.

The edges are shuffled and sorted once. After that, each step is one shuffle of partially aggregated sums.
An iteration runs several steps and is checkpointed, so a lost executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.measures import ceil_div, sum_or_zero
from cellmeter.operators.groups import with_group_aggregates
from cellmeter.session import cached, without_adaptive_execution
from cellmeter.storage import IterationCheckpointer, materialize_with_metrics

# Above this out-degree, a node's edges are split across relays (virtual nodes) to spread them over several tasks.
EDGES_PER_RELAY = 20_000
STEPS_PER_ITERATION = 10

# Identifies a node, whose relay number is 0, or one of its relays.
_SENDER_KEYS = ["node", "relay"]


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Assign each edge to a sender and compute `share`, the fraction of the sender's residual that it carries."""
    degree_aggs = {
        "out_weight": F.sum("weight"),
        "relays": ceil_div(F.count("*"), EDGES_PER_RELAY),
    }
    relay = F.when(
        F.col("relays") > 1, F.pmod(F.xxhash64("target"), "relays") + 1
    ).otherwise(0)
    return with_group_aggregates(edges, ["source"], "target", **degree_aggs).select(
        F.col("source").alias("node"),
        relay.alias("relay"),
        "relays",
        "target",
        (damping * F.col("relays") * F.col("weight") / F.col("out_weight")).alias(
            "share"
        ),
    )


def _build_links(transitions: DataFrame, senders: DataFrame) -> DataFrame:
    """Add links from each node to its relays, and a self-loop with a null `share` for every sender."""
    self_loops = senders.withColumns(
        {"target": F.col("node"), "target_relay": F.col("relay")}
    )
    relay_links = self_loops.filter(F.col("relay") > 0).withColumns(
        {"relay": F.lit(0), "share": 1 / F.col("relays")}
    )
    return (
        transitions.withColumn("target_relay", F.lit(0))
        .unionByName(relay_links)
        .unionByName(self_loops, allowMissingColumns=True)
        .drop("relays")
        .repartition(*_SENDER_KEYS)
        .sortWithinPartitions(*_SENDER_KEYS)
    )


def _run_iteration(state: DataFrame, links: DataFrame) -> DataFrame:
    """Add residuals to scores and propagate them, for several steps. Self-loops carry the scores forward."""
    receiver_keys = [
        F.col("target").alias("node"),
        F.col("target_relay").alias("relay"),
    ]
    score = sum_or_zero(
        F.when(F.col("share").isNull(), F.col("score") + F.col("due"))
    ).alias("score")
    residual = sum_or_zero(F.col("due") * F.col("share")).alias("due")
    for _ in range(STEPS_PER_ITERATION):
        state = (
            links.hint("merge")
            .join(state, _SENDER_KEYS)
            .groupBy(*receiver_keys)
            .agg(score, residual)
        )
    return state


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return the PageRank `score` of each `node`, following edges from `source` to `target` by `weight`.

    The scores sum to 1. Iteration stops once the total mass still to be propagated is within `tolerance`.
    """
    transitions, edge_metrics = materialize_with_metrics(
        _build_transitions(edges, damping), edges=F.count("*")
    )
    is_node = F.col("relay") == 0
    relays = transitions.filter(~is_node).select(*_SENDER_KEYS, "relays").distinct()
    senders = nodes.select("node", F.lit(0).alias("relay")).unionByName(
        relays, allowMissingColumns=True
    )
    senders, node_metrics = materialize_with_metrics(senders, nodes=F.count_if(is_node))

    state = senders.select(
        *_SENDER_KEYS, F.lit(0.0).alias("score"), is_node.cast("double").alias("due")
    )
    sums = {
        "paid": sum_or_zero(F.when(is_node, F.col("score"))),
        "net_due": sum_or_zero("due"),
        "left": sum_or_zero(F.abs("due")),
    }
    checkpointer = IterationCheckpointer()
    with without_adaptive_execution(
        nodes.sparkSession, node_metrics["nodes"] + edge_metrics["edges"]
    ), cached(_build_links(transitions, senders)) as links:
        while True:
            state, metrics = checkpointer.store(_run_iteration(state, links), **sums)
            if metrics["left"] / (1 - damping) <= tolerance * metrics["paid"]:
                return state.filter(is_node).select(
                    "node", (F.col("score") / metrics["paid"]).alias("score")
                )
            # Subtracting the mean residual only rescales the scores, and zero-sum residuals converge much faster.
            state = state.withColumn(
                "due",
                F.col("due")
                - is_node.cast("int") * metrics["net_due"] / node_metrics["nodes"],
            )
