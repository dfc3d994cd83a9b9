"""Near-duplicate detection using SimHash (Charikar, 2002) and a Gray-order index."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellmeter.llm.columns import row_key, text_bytes
from cellmeter.llm.gray_index import BITS, find_hamming_links
from cellmeter.llm.tasks import apply_batched_udf, split_words
from cellmeter.operators.graph import connected_components
from cellmeter.operators.groups import salt_bucket, with_group_aggregates
from cellmeter.operators.ranking import top_rows
from cellmeter.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42


def _simhash(text: bytes, shingle_words: int) -> int:
    words = split_words(text)
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def simhash(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long. A bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle counts. Text
    shorter than `shingle_words` words forms one shingle. Null text or text with no words has fingerprint zero.
    """
    return apply_batched_udf(
        partial(_simhash, shingle_words=shingle_words), "long", text_bytes(text)
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each distinct fingerprint a `group`, the minimum fingerprint in its connected component."""
    components = connected_components(find_hamming_links(fingerprints, max_distance))
    joined = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("group", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only `doc_id`, `fingerprint` and `component_id` (the connected component's minimum id) for each row.

    All fingerprints within Hamming distance `max_distance` are connected. Fingerprints are deduplicated
    before the search, so exact duplicates add no search cost. Null and empty texts are matched
    like any other. `component_id` is null only if every id in the group is null, and
    rows that share an id are grouped independently by their text.
    """
    fingerprinted = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    fingerprinted = fingerprinted.withColumn("salt", salt_bucket("doc_id"))
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.collect_set("salt").alias("salts")
        )
    )
    components = with_group_aggregates(
        _cluster_fingerprints(distinct_fingerprints, max_distance),
        ["group"],
        "fingerprint",
        component_id=F.min("first_id"),
    )
    salted_components = components.select(
        "fingerprint", F.explode("salts").alias("salt"), "component_id"
    )
    return fingerprinted.join(salted_components, ["fingerprint", "salt"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per group from `near_duplicate_groups`, preserving all columns.

    Keeps the row with the lowest id, nulls last. Ties are broken by text hash and then by the other
    columns, and only one copy of identical rows is kept. Null and empty texts belong to the same group.
    """
    fingerprinted = documents.select(
        row_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    canonical_keys = materialize(
        _cluster_fingerprints(distinct_fingerprints, max_distance)
        .groupBy("group")
        .agg(F.min("key").alias("key"))
        .drop("group")
    )
    keyed = documents.select(row_key().alias("key"), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").withField("text", F.col("row.text").isNull()))
    return (
        top_rows(keyed, ["key"], [tiebreaker], 1, "place")
        .join(canonical_keys, "key", "semi")
        .select("row.*")
    )
