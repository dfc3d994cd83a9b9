"""An exact Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Neighbours in Gray order share most leading bits. Each node covers a contiguous range and
stores masks of the bits that are always 1 (`ones`) and always 0 (`zeros`). The masks give a lower bound on
the distance between two nodes that tightens with depth. Node pairs are pruned once it exceeds the threshold.

Fingerprints within distance d match on at least one of d + 1 blocks. One index is built for each rotation
that moves a block to the leading bits, and pairs that differ in that block are also pruned. Each page is
then compared with a few other pages instead of hundreds.

Levels above the pages are searched with joins, and levels within a page are searched inside tasks. Pages have
a fixed size, so a dense cluster of fingerprints is distributed across tasks like any other range.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.tasks import slice_batches, build_spanning_forest
from cellmeter.storage import materialize_with_metrics

BITS = 64
PAGE_SIZE = 10_000
# A node above the pages has 2 ** FANOUT_BITS children.
FANOUT_BITS = 6
_PAIR_BATCH_SIZE = 1 << 16
_PAGE_SCHEMA = (
    "rotation int, first_rank long, ones long, zeros long, fingerprints binary"
)

_Level = tuple[np.ndarray, np.ndarray]


def _block_bits(max_distance: int) -> int:
    return BITS // (max_distance + 1)


def _rotate_left(fingerprints: np.ndarray, rotation: int) -> np.ndarray:
    codes = fingerprints.view(np.uint64)
    return (codes << rotation) | (codes >> (-rotation % BITS))


def _sort_by_gray_rank(fingerprints: DataFrame, rotations: list[int]) -> DataFrame:
    entries = fingerprints.select(
        "fingerprint", F.explode(F.lit(rotations)).alias("rotation")
    ).withColumn(
        "rank",
        F.expr(
            f"shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, {BITS} - rotation)"
        ),
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return entries.orderBy("rotation", "rank")


def _split_into_pages(
    batches: Iterable[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, page_size):
        rotations, ranks, fingerprints = (
            batch[name].to_numpy() for name in ("rotation", "rank", "fingerprint")
        )
        for rotation in np.unique(rotations):
            mask = rotations == rotation
            codes = _rotate_left(fingerprints[mask], int(rotation)).view(np.int64)
            yield pa.record_batch(
                {
                    "rotation": [rotation],
                    "first_rank": ranks[mask][:1],
                    "ones": [np.bitwise_and.reduce(codes)],
                    "zeros": [np.bitwise_and.reduce(~codes)],
                    "fingerprints": [fingerprints[mask].tobytes()],
                }
            )


def _prefix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{side}_{name}" for name in df.columns if name != "rotation"}
    )


def _find_candidate_page_pairs(
    pages: DataFrame, max_pages: int, max_distance: int
) -> DataFrame:
    """Traverse each index from the root to find page pairs that may contain fingerprints within `max_distance`."""
    page_no = (
        F.row_number().over(Window.partitionBy("rotation").orderBy("first_rank")) - 1
    )
    headers = pages.drop("fingerprints").withColumn("page_no", page_no)
    diff_bits = F.expr("(left_ones & right_zeros) | (left_zeros & right_ones)")
    prefix_matches = (
        F.shiftrightunsigned(diff_bits, BITS - _block_bits(max_distance)) == 0
    )
    is_candidate = (
        prefix_matches
        & (F.bit_count(diff_bits) <= max_distance)
        & (F.col("left_node") <= F.col("right_node"))
    )
    pairs = headers.filter("page_no = 0").selectExpr(
        "rotation", "page_no AS left_node", "page_no AS right_node"
    )
    for height in reversed(
        range(math.ceil(math.log2(max(max_pages, 2)) / FANOUT_BITS))
    ):
        nodes = (
            headers.groupBy(
                "rotation", F.shiftright("page_no", height * FANOUT_BITS).alias("node")
            )
            .agg(
                *[F.bit_and(name).alias(name) for name in ("ones", "zeros")],
                F.min("first_rank").alias("first_rank"),
            )
            .withColumn("parent", F.shiftright("node", FANOUT_BITS))
        )
        pairs = pairs.selectExpr(
            "rotation", "left_node AS left_parent", "right_node AS right_parent"
        )
        for side in ("left", "right"):
            pairs = pairs.join(
                _prefix_columns(nodes, side), ["rotation", f"{side}_parent"]
            )
        pairs = pairs.filter(is_candidate)
    return pairs.select("rotation", "left_first_rank", "right_first_rank")


def _build_tree_levels(codes: np.ndarray, height: int) -> list[_Level]:
    """Build the `ones` and `zeros` masks for each level of a binary tree over `codes`, from the leaves up."""
    levels = [(codes, ~codes)]
    for _ in range(height):
        levels.append(
            tuple(
                np.bitwise_and.reduceat(bits, np.arange(0, len(bits), 2))
                for bits in levels[-1]
            )
        )
    return levels


def _find_near_pair_indices(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching code pairs in two pages, searching depth-first to limit memory use."""
    height = max(len(left), len(right)).bit_length()
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    suffix_bits = BITS - _block_bits(max_distance)
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, left_idx, right_idx = stack.pop()
        if level == 0:
            yield left_idx, right_idx
            continue
        (left_ones, left_zeros), (right_ones, right_zeros) = (
            left_levels[level - 1],
            right_levels[level - 1],
        )
        left_idx = (2 * left_idx[:, None] + [0, 0, 1, 1]).ravel()
        right_idx = (2 * right_idx[:, None] + [0, 1, 0, 1]).ravel()
        in_bounds = (left_idx < len(left_ones)) & (right_idx < len(right_ones))
        left_idx = left_idx[in_bounds]
        right_idx = right_idx[in_bounds]
        diff_bits = (left_ones[left_idx] & right_zeros[right_idx]) | (
            left_zeros[left_idx] & right_ones[right_idx]
        )
        candidates = np.flatnonzero(
            (diff_bits >> suffix_bits == 0)
            & (np.bitwise_count(diff_bits) <= max_distance)
        )
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            batch = candidates[start : start + _PAIR_BATCH_SIZE]
            stack.append((level - 1, left_idx[batch], right_idx[batch]))


def _search_pages(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for row in slice_batches(batches, 1):
        (pair,) = row.to_pylist()
        pages = [
            np.frombuffer(pair[f"{side}_fingerprints"], np.int64)
            for side in ("left", "right")
        ]
        fingerprints, nodes = np.unique(np.concatenate(pages), return_inverse=True)
        index_pairs = _find_near_pair_indices(
            *[_rotate_left(page, pair["rotation"]) for page in pages], max_distance
        )
        edges = (
            (nodes[left_idx], nodes[len(pages[0]) + right_idx])
            for left_idx, right_idx in index_pairs
        )
        sources, targets = build_spanning_forest(len(fingerprints), edges)
        yield pa.record_batch(
            {"source": fingerprints[sources], "target": fingerprints[targets]}
        )


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return (`source`, `target`) edges that connect all distinct `fingerprint` values within `max_distance` bits.

    Each task emits only a spanning forest, which preserves the connected components of the full set of matches.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    rotations = [block * _block_bits(max_distance) for block in range(max_distance + 1)]
    pages, metrics = materialize_with_metrics(
        _sort_by_gray_rank(fingerprints, rotations).mapInArrow(
            partial(_split_into_pages, page_size=page_size), _PAGE_SCHEMA
        ),
        **{
            f"pages_{rotation}": F.count_if(F.col("rotation") == rotation)
            for rotation in rotations
        },
    )
    pairs = _find_candidate_page_pairs(pages, max(metrics.values()), max_distance)
    for side in ("left", "right"):
        pairs = pairs.join(
            _prefix_columns(pages.drop("ones", "zeros"), side),
            ["rotation", f"{side}_first_rank"],
        )
    return pairs.mapInArrow(
        partial(_search_pages, max_distance=max_distance), "source long, target long"
    )
