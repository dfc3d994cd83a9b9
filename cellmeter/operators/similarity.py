"""Exact top-k nearest neighbours among sets, by Jaccard similarity.

Candidate pairs come from a self-join on set members. A member of very many sets, a hub, would turn that
into a near cross join, so the most frequent hubs are excluded from it:

* Each set stores its hubs as a bitmask, and their contribution to an overlap is a population count.
* The other members are joined first. The resulting matches give each set a similarity threshold.
* Candidates that share only hubs must share enough of them to reach it. So a set probes only a prefix of
  its rarest hubs, if any (prefix filtering). It probes the rarest first, which raises the threshold.
* Among candidates that share equally many hubs, the smallest are the most similar. Only they are scored.

Pruning never drops a candidate that could be in the result. Overlaps are partially aggregated in the
join tasks, so a pair of sets is shuffled once per task rather than once per member. Hubs that do not fit
in the bitmask are counted that way too, each salted across several tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.measures import ceil_div
from cellmeter.operators.ranking import top_rows
from cellmeter.storage import materialize, materialize_with_metrics

MAX_HUBS = 1024
HUB_THRESHOLD = 256
_WORD_BITS = 64
# Prevents floating-point rounding from tightening a bound.
_EPSILON = 1e-6


def _with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *[name if name in join_keys else f"other_{name}" for name in df.columns]
    )


def _hub_bitmask(num_words: int) -> Column:
    """Encode the row's `hubs` as a bitmask, stored as an array of 64-bit words."""
    word_sql = "aggregate(hubs, 0L, (bits, hub) -> if(hub DIV {bits} = {no}, bits | shiftleft(1L, hub % {bits}), bits))"
    return F.array(
        *[F.expr(word_sql.format(no=i, bits=_WORD_BITS)) for i in range(num_words)]
    )


def _common_hub_count(num_words: int) -> Column:
    return sum(
        F.bit_count(F.col("mask")[i].bitwiseAND(F.col("other_mask")[i]))
        for i in range(num_words)
    )


def _find_frequent_members(memberships: DataFrame, threshold: int) -> DataFrame:
    return memberships.groupBy("member").count().filter(F.col("count") > threshold)


def _salted_join(sets: DataFrame, others: DataFrame, bucket_size: int) -> DataFrame:
    """Join on `member`, salted so that each join key has at most about `bucket_size` rows of `others`."""
    salts = _find_frequent_members(others, bucket_size).select(
        "member", ceil_div(F.col("count"), bucket_size).alias("salts")
    )
    salt_count = F.coalesce("salts", F.lit(1))
    left = sets.join(salts, "member", "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    right = others.join(salts, "member", "left").withColumn(
        "salt", F.pmod(F.xxhash64("id"), salt_count)
    )
    return left.join(_with_other_prefix(right, "member", "salt"), ["member", "salt"])


def _select_top_matches(candidates: DataFrame, top_k: int) -> DataFrame:
    similarity = F.col("shared") / (
        F.col("size") + F.col("other_size") - F.col("shared")
    )
    scored = candidates.select(
        "owner",
        "other_owner",
        "size",
        "other_size",
        "shared",
        similarity.alias("similarity"),
    )
    return top_rows(
        scored, ["owner"], [F.desc("similarity"), "other_owner"], top_k, "place"
    )


def _rarest_common_hub(num_words: int) -> Column:
    common = [
        F.col("mask")[i].bitwiseAND(F.col("other_mask")[i]) for i in range(num_words)
    ]
    # Select the bits below the lowest set bit. Clearing the sign bit keeps the subtraction from overflowing.
    low_bits = [
        F.bitwise_not(bits).bitwiseAND(bits.bitwiseAND(2**63 - 1) - 1)
        for bits in common
    ]
    return F.coalesce(
        *[
            F.when(common[i] != 0, F.bit_count(low_bits[i]) + i * _WORD_BITS)
            for i in range(num_words)
        ]
    )


def _find_hub_candidates(
    candidate_sets: DataFrame,
    query_sets: DataFrame,
    probe_hubs: Column,
    num_words: int,
    top_k: int,
    bucket_size: int,
) -> DataFrame:
    """Find each query set's smallest candidates that reach its `floor` and whose rarest shared hub is in `probe_hubs`."""
    probes = query_sets.groupBy("mask", "hubs").agg(
        *[F.min(name).alias(name) for name in ("needed", "floor", "size")]
    )
    pairs = _salted_join(
        probes.withColumn("member", F.explode(probe_hubs)).drop("hubs"),
        candidate_sets.withColumn("member", F.explode("hubs")).drop("hubs"),
        bucket_size,
    )
    shared = _common_hub_count(num_words)
    meets_threshold = shared * (1 + F.col("floor")) + _EPSILON >= F.col("floor") * (
        F.col("size") + F.col("other_size")
    )
    matches = pairs.filter(
        meets_threshold
        & (shared >= F.col("needed"))
        & (F.col("member") == _rarest_common_hub(num_words))
    )
    overlaps = matches.select(
        "mask", "other_owner", "other_size", shared.alias("shared")
    )
    top_matches = top_rows(
        overlaps, ["mask", "shared"], ["other_size", "other_owner"], top_k + 1, "place"
    )
    return query_sets.join(top_matches, "mask").filter(
        F.col("owner") != F.col("other_owner")
    )


def most_similar_sets(
    memberships: DataFrame,
    top_k: int,
    min_shared: int,
    hub_threshold: int = HUB_THRESHOLD,
) -> DataFrame:
    """For each `owner` of a set of `member` values, rank the sets sharing at least `min_shared` members.

    Returns `owner`, `other_owner`, `place`, `shared` and `similarity` for the `top_k` most similar sets,
    breaking ties by smallest owner. `hub_threshold` affects performance but not the result.
    """
    memberships = materialize(memberships.select("owner", "member").distinct())
    top_members = (
        _find_frequent_members(memberships, hub_threshold)
        .orderBy(F.desc("count"), "member")
        .limit(MAX_HUBS)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "member"))).member
    hubs, metrics = materialize_with_metrics(
        top_members.select(F.posexplode(rarest_first).alias("hub", "member")),
        hubs=F.count("*"),
    )
    num_words = metrics["hubs"] // _WORD_BITS + 1
    tagged_members = memberships.join(F.broadcast(hubs), "member", "left")
    sets = materialize(
        tagged_members.groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            F.sort_array(F.collect_list("hub")).alias("hubs"),
        )
        .filter(F.col("size") >= min_shared)
        .withColumns(
            {"id": F.monotonically_increasing_id(), "mask": _hub_bitmask(num_words)}
        )
    )

    non_hub_members = (
        tagged_members.filter(F.isnull("hub"))
        .join(sets, "owner")
        .select("id", "member")
    )
    pair_cols = ["owner", "other_owner", "size", "other_size"]
    overlaps = (
        _salted_join(non_hub_members, non_hub_members, hub_threshold)
        .filter(F.col("id") < F.col("other_id"))
        .groupBy("id", "other_id")
        .count()
        .filter(F.col("count") + metrics["hubs"] >= min_shared)
        .join(sets, "id")
        .join(_with_other_prefix(sets), "other_id")
        .withColumn("shared", F.col("count") + _common_hub_count(num_words))
        .filter(F.col("shared") >= min_shared)
        .select(
            F.stack(
                F.lit(2), *pair_cols, "other_owner", "owner", "other_size", "size"
            ).alias(*pair_cols),
            "shared",
        )
    )
    top_matches = _select_top_matches(overlaps, top_k)
    # Keep one more than `top_k`, because the query set may itself be among the smallest.
    candidate_sets = top_rows(
        sets.filter(F.size("hubs") >= min_shared),
        ["mask"],
        ["size", "owner"],
        top_k + 1,
        "place",
    )
    prefix_parts = [
        F.slice("hubs", 1, 1),
        F.slice("hubs", 2, F.size("hubs") - F.col("needed")),
    ]
    for probe_hubs in prefix_parts if metrics["hubs"] >= min_shared else []:
        top_matches = materialize(top_matches)
        thresholds = top_matches.filter(F.col("place") == top_k).select(
            "owner", F.col("similarity").alias("floor")
        )
        min_overlap = F.greatest(
            F.ceil(F.col("floor") * F.col("size") - _EPSILON), F.lit(min_shared)
        )
        query_sets = (
            sets.join(thresholds, "owner", "left")
            .fillna({"floor": 0})
            .withColumn("needed", min_overlap)
        )
        hub_matches = _find_hub_candidates(
            candidate_sets,
            query_sets.filter("size(hubs) >= needed"),
            probe_hubs,
            num_words,
            top_k,
            hub_threshold,
        )
        # A pair that missed the top k above is scored here on its hubs alone, so it is eliminated again.
        all_matches = top_matches.select(*pair_cols, "shared").unionByName(
            hub_matches.select(*pair_cols, "shared")
        )
        top_matches = _select_top_matches(
            all_matches.groupBy(*pair_cols).agg(F.max("shared").alias("shared")), top_k
        )
    return top_matches.select("owner", "other_owner", "place", "shared", "similarity")
