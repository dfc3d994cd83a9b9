"""MinHash LSH banding (Broder, 1997) and exact Jaccard verification of candidate paragraphs.

Each member of a bucket is first compared with one pivot, which links near-duplicates of an original in
linear time. A member that does not match the pivot can only match another member if they share a shingle
missing from the pivot, or if the other member is small enough to reach the threshold without one. It is
therefore compared only with members that have such a feature, in bounded-size blocks distributed across
tasks. This gives the same connected components as verifying every candidate pair, and tasks emit spanning
forests rather than all matching pairs.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cellmeter.llm.tasks import (
    apply_batched_udf,
    odd_multipliers,
    mix64,
    build_spanning_forest,
)
from cellmeter.operators.groups import with_group_aggregates
from cellmeter.storage import materialize

BLOCK_WORDS = 1 << 15
_SHINGLE_BATCH_SIZE = 1 << 12
# A feature is a positive shingle hash, a negated shingle count, or this wildcard, which every member has.
_WILDCARD_FEATURE = 0
# Prevents floating-point rounding from tightening a bound.
_EPSILON = 1e-9
_PIVOT_COMPARISON_SCHEMA = "node: long, pivot: long, linked: boolean, n_words: int, has: array<long>, asks_for: array<long>"
_LINK_SCHEMA = "source: long, target: long"


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding that reaches `recall` at `similarity`, preferring fewer bands."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {similarity}"
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        return odd_multipliers(self.bands * self.rows).astype(np.uint32)

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        if len(shingles) > _SHINGLE_BATCH_SIZE:
            return np.minimum(*map(self._minima, np.array_split(shingles, 2)))
        return np.minimum.reduce(
            shingles.astype(np.uint32)[:, None] * self._permutations
        )

    def keys(self, shingle_sets: Iterable[np.ndarray]) -> np.ndarray:
        """Return a row of bucket keys, one per band, for each non-empty array of 64-bit shingle hashes."""
        signatures = np.array(list(map(self._minima, shingle_sets)), np.uint64)
        return (
            mix64(signatures)
            .reshape(-1, self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )


def prefix_keys(shingles: set[int], similarity: float) -> list[int]:
    """Return prefix-filter keys, so that any two sets reaching `similarity` share one (Chaudhuri et al., 2006)."""
    return sorted(shingles)[
        : len(shingles) - math.ceil(similarity * len(shingles) - _EPSILON) + 1
    ]


def _extract_shingles(paragraph: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = paragraph.split()
    return set(zip(*[words[start:] for start in range(shingle_words)]))


def _hash_shingles_by_rarity(
    shingles: set[tuple[bytes, ...]], known_words: set[bytes]
) -> list[int]:
    """Hash shingles to features. Those with more unknown words sort first, as they are more likely to be rare."""
    ranked = [
        (
            sum(map(known_words.__contains__, shingle)),
            xxh3_64_intdigest(b" ".join(shingle)) >> 1,
        )
        for shingle in shingles
    ]
    return [feature for _, feature in sorted(ranked)]


def _select_probe_features(
    size: int, extra_hashes: list[int], feature_counts: Counter, similarity: float
) -> list[int]:
    """Select probe features such that every similar member has at least one.

    `size` is the paragraph's shingle count, and `extra_hashes` identifies its shingles missing from the pivot.
    """
    pivot_overlap = size - len(extra_hashes)
    min_overlap = math.ceil(similarity * size - _EPSILON)
    rarest = sorted(extra_hashes, key=feature_counts.get)[
        : len(extra_hashes) - max(min_overlap - pivot_overlap, 1) + 1
    ]
    # A match that shares none of the extra shingles can have at most this many shingles.
    max_size = math.floor(pivot_overlap / similarity - len(extra_hashes) + _EPSILON)
    features = rarest + [-other_size for other_size in range(min_overlap, max_size + 1)]
    is_selective = (
        sum(feature_counts[feature] for feature in features) - len(rarest)
        < feature_counts[_WILDCARD_FEATURE]
    )
    return features if is_selective else [_WILDCARD_FEATURE]


def _compare_with_pivot(
    members: list[dict], shingle_words: int, similarity: float
) -> list[tuple]:
    """Compare members with the pivot (flagged by `asks`) and return `_PIVOT_COMPARISON_SCHEMA` rows."""
    pivot, *candidates = sorted(
        members, key=lambda member: (not member["asks"], member["node"])
    )
    pivot_shingles = _extract_shingles(pivot["words"], shingle_words)
    shingle_sets = [
        _extract_shingles(member["words"], shingle_words) for member in candidates
    ]
    known_words = set(pivot["words"].split())
    extra_hash_lists = [
        _hash_shingles_by_rarity(shingles - pivot_shingles, known_words)
        for shingles in shingle_sets
    ]
    feature_lists = [
        [*extra_hashes, -len(shingles), _WILDCARD_FEATURE]
        for shingles, extra_hashes in zip(shingle_sets, extra_hash_lists)
    ]
    feature_counts = Counter(chain.from_iterable(feature_lists))
    comparisons = []
    for member, shingles, extra_hashes, features in zip(
        candidates, shingle_sets, extra_hash_lists, feature_lists
    ):
        linked = (len(shingles) - len(extra_hashes)) / (
            len(pivot_shingles) + len(extra_hashes)
        ) >= similarity
        probe_features = (
            []
            if linked
            else _select_probe_features(
                len(shingles), extra_hashes, feature_counts, similarity
            )
        )
        comparisons.append(
            (
                member["node"],
                pivot["node"],
                linked,
                member["words"].count(b" ") + 1,
                features,
                probe_features,
            )
        )
    return comparisons


def _shared_shingle_masks(
    paragraphs: list[bytes], shingle_words: int
) -> list[tuple[int, int]]:
    """Return each paragraph's distinct shingle count and a bitmask of the shingles it shares with others."""
    shingle_sets = [
        _extract_shingles(paragraph, shingle_words) for paragraph in paragraphs
    ]
    shared = [
        shingle
        for shingle, count in Counter(chain.from_iterable(shingle_sets)).items()
        if count > 1
    ]
    bit_by_shingle = {shingle: bit for bit, shingle in enumerate(shared)}
    masks = []
    for shingles in shingle_sets:
        bits = np.zeros(len(shared), bool)
        bits[
            [
                bit_by_shingle[shingle]
                for shingle in shingles
                if shingle in bit_by_shingle
            ]
        ] = True
        masks.append((len(shingles), int.from_bytes(np.packbits(bits), "big")))
    return masks


def _find_block_links(
    members: list[dict], shingle_words: int, similarity: float
) -> list[dict]:
    """Compare probes (flagged by `asks`) with all members and return a spanning forest of the verified links."""
    members = sorted(members, key=lambda member: not member["asks"])
    paragraphs = {member["node"]: member["words"] for member in members}
    masks = _shared_shingle_masks(list(paragraphs.values()), shingle_words)

    def find_links(probe_index: int) -> tuple[np.ndarray, np.ndarray]:
        size, mask = masks[probe_index]
        overlaps = np.array([(mask & other).bit_count() for _, other in masks])
        matches = np.flatnonzero(overlaps / (size + sizes - overlaps) >= similarity)
        return np.full(len(matches), probe_index), matches

    sizes = np.array([size for size, _ in masks])
    nodes = list(paragraphs)
    sources, targets = build_spanning_forest(
        len(nodes), map(find_links, range(sum(member["asks"] for member in members)))
    )
    return [
        {"source": nodes[source], "target": nodes[target]}
        for source, target in zip(sources, targets)
    ]


def _required_block_count(words: Column, block_words: int) -> Column:
    return F.ceil(F.sum(words) / block_words)


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _build_pivot_blocks(paragraphs: DataFrame, block_words: int) -> DataFrame:
    """Hash-partition each bucket into blocks and replicate the pivot (flagged by `asks`) to each block."""
    members = with_group_aggregates(
        paragraphs.select(
            "node", "uses", "n_words", F.explode("buckets").alias("bucket")
        ),
        ["bucket"],
        "node",
        pivot=F.max(F.struct("uses", "node")).node,
        blocks=_required_block_count(F.col("n_words"), block_words),
    )
    pivot_pairs = (
        members.filter("node != pivot")
        .groupBy("pivot", "node")
        .agg(F.max("blocks").alias("blocks"))
    )
    endpoints = F.stack(F.lit(2), "pivot", F.lit(True), "node", F.lit(False)).alias(
        "node", "asks"
    )
    return pivot_pairs.select(
        F.xxhash64("pivot", _assign_block("blocks")).alias("block"), endpoints
    ).distinct()


def _grids(followers: DataFrame, block_words: int) -> DataFrame:
    """Build a block grid per pivot and feature, with probes as rows and members that have the feature as columns."""
    roles = followers.select(
        "pivot",
        "node",
        "n_words",
        F.expr("stack(2, asks_for, true, has, false) AS (traits, asks)"),
    )
    features = roles.withColumn("trait", F.explode("traits"))
    is_probe = F.col("asks")
    grouped = with_group_aggregates(
        features.select(
            F.xxhash64("pivot", "trait").alias("grid"), "node", "n_words", "asks"
        ),
        ["grid"],
        "node",
        height=_required_block_count(F.when(is_probe, F.col("n_words")), block_words),
        width=_required_block_count(F.when(~is_probe, F.col("n_words")), block_words),
        has_pair=F.min("node") < F.max("node"),
    )

    def explode_block_indices(blocks: str, is_partitioned: Column) -> Column:
        return F.explode(
            F.when(is_partitioned, F.array(_assign_block(blocks))).otherwise(
                F.sequence(F.lit(0), F.col(blocks) - 1)
            )
        )

    cells = (
        grouped.filter("has_pair AND height > 0 AND width > 0")
        .withColumn("row", explode_block_indices("height", is_probe))
        .withColumn("column", explode_block_indices("width", ~is_probe))
    )
    return cells.select(
        F.xxhash64("grid", "row", "column").alias("block"), "node", "asks"
    )


def find_verified_links(
    paragraphs: DataFrame,
    shingle_words: int,
    similarity: float,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return `source` and `target` links between paragraphs that share a bucket and reach the Jaccard `similarity`.

    `paragraphs` must have the columns `node` (unique ID), `words` (space-joined), `n_words`, `buckets` and `uses`
    (occurrence count). Each bucket's pivot is its most frequent member, which is most likely the original.
    """

    def compare_blocks(
        assignments: DataFrame, compare_fn: Callable, schema: str
    ) -> DataFrame:
        members = assignments.join(paragraphs.select("node", "words"), "node")
        blocks = members.groupBy("block").agg(
            F.collect_list(F.struct("node", "asks", "words")).alias("members")
        )
        block_fn = partial(
            compare_fn, shingle_words=shingle_words, similarity=similarity
        )
        return blocks.select(
            F.inline(
                apply_batched_udf(
                    block_fn, f"array<struct<{schema}>>", F.col("members")
                )
            )
        )

    comparisons = materialize(
        compare_blocks(
            _build_pivot_blocks(paragraphs, block_words),
            _compare_with_pivot,
            _PIVOT_COMPARISON_SCHEMA,
        )
    )
    pivot_links = comparisons.filter("linked").selectExpr(
        "node AS source", "pivot AS target"
    )
    return pivot_links.unionByName(
        compare_blocks(
            _grids(comparisons, block_words), _find_block_links, _LINK_SCHEMA
        )
    )
