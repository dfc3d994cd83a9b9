import random

import pytest
import xxhash

from cellmeter.llm import queries
from cellmeter.llm.gray_index import find_hamming_links
from cellmeter.llm.simhash import drop_near_duplicates, near_duplicate_groups
from cellmeter.session import settings
from tests.llm import brute_force
from tests.llm.support import (
    assert_extra_columns_preserved,
    apply_random_edits,
    create_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    read_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def fingerprint(text):
    words = brute_force.words(text)
    shingles = brute_force.ngrams(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = brute_force.connected_components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 3
    )
    fingerprints_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    other_id
                    for other_id, other_value in fingerprints_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_groups_match_brute_force(spark, corpus):
    expected = expected_groups(read_table(corpus, "documents", "doc_id", "text"))
    assert_same_rows(queries.near_duplicates(spark, corpus), expected)


@pytest.mark.parametrize(
    ("distance", "page_size"), [(3, 7), (3, 10_000), (5, 40), (0, 40)]
)
def test_index_components_match_brute_force(spark, many_tasks, distance, page_size):
    rng = random.Random(distance)
    fingerprints = {
        0,
        2**64 - 1,
        2**63,
        2**63 - 1,
        *(rng.getrandbits(64) for _ in range(150)),
        *range(5 << 40, (5 << 40) + 150),
    }
    for _ in range(500):
        fingerprints.add(
            rng.choice(sorted(fingerprints))
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed_df = create_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint bigint",
    )
    links = {
        frozenset(endpoint % 2**64 for endpoint in link)
        for link in find_hamming_links(signed_df, distance, page_size).collect()
    }
    actual = brute_force.connected_components(
        fingerprints, lambda *pair: frozenset(pair) in links
    )
    assert actual == brute_force.connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )


def test_dense_cluster_yields_sparse_links_instead_of_all_pairs(spark):
    cluster_df = create_df(
        spark, [(value,) for value in range(4096)], "fingerprint bigint"
    )
    assert find_hamming_links(cluster_df, 3).count() < 4 * 4096


def test_keeps_one_representative_per_group(spark):
    original = generate_text("original", 3000)
    rows = [
        *make_edge_case_rows(),
        (20, original),
        (21, original.upper().replace("Ü", "ü").replace("É", "é")),
        (None, original),
    ]
    rows += [(19, apply_random_edits(original, 1, 1))]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows))
    ).cache()
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(1,), (4,), (5,), (None,), (6,), (6,), (-7,), (19,)],
    )
    assert_extra_columns_preserved(deduplicated_df)
    deduplicated_df.unpersist()


def test_shuffles_text_once_when_broadcast_is_disabled(spark, odd_corpus):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            drop_near_duplicates(spark.read.parquet(f"{odd_corpus}/documents.parquet"))
        )
    # The second exchange shuffles the keys of the rows to keep.
    assert plan.count("Exchange") == 2


def test_conflicting_columns_do_not_affect_groups(spark):
    rows = [(2, "a b c d"), (1, "A  b c\td"), (3, "other")]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(create_df(spark, rows), "component_id")
    )
    assert_same_rows(groups_df.drop("fingerprint"), [(1, 1), (2, 1), (3, 3)])


def test_rejects_out_of_range_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_hamming_links(create_df(spark, [], "fingerprint bigint"), 64)
