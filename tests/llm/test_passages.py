import random
from collections import Counter, defaultdict
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pytest

from cellmeter.llm import minhash, queries
from cellmeter.llm.minhash import Banding, find_verified_links
from cellmeter.llm.passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import (
    assert_extra_columns_preserved,
    apply_random_edits,
    create_df,
    generate_text,
    read_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def group_similar_paragraphs(paragraphs):
    shingles = {
        paragraph: set(map(hash, brute_force.ngrams(paragraph.split(" "), 5)))
        for paragraph in paragraphs
    }

    def are_similar(left_text, right_text):
        left = shingles[left_text]
        right = shingles[right_text]
        is_candidate = 0.8 <= len(left) / len(right) <= 1.25 and not left.isdisjoint(
            right
        )
        return is_candidate and len(left & right) / len(left | right) >= 0.8

    # A paragraph can only be a near duplicate if most of its shingles also occur in other paragraphs.
    shingle_counts = Counter(
        shingle for shingle_set in shingles.values() for shingle in shingle_set
    )
    candidates = [
        text
        for text, shingle_set in shingles.items()
        if sum(shingle_counts[shingle] > 1 for shingle in shingle_set)
        > len(shingle_set) / 2
    ]
    return {text: {text} for text in shingles} | brute_force.connected_components(
        candidates, are_similar
    )


def positions_in_long_spans(positions):
    spans = [
        list(group)
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return {pos for span in spans if len(span) >= 50 for _, pos in span}


def expected_rows(rows):
    """Yield the document ID, remaining text, repeated word count and removed word count for each row."""

    def extract_passages(text):
        words = brute_force.words(text)
        start = 0
        short_line_lengths = []
        if len(words) < 50:
            return
        yield from (
            (ngram_hash, range(pos, pos + 50))
            for pos, ngram_hash in enumerate(map(hash, brute_force.ngrams(words, 50)))
        )
        for line in [*filter(None, map(brute_force.words, text.split("\n"))), []]:
            if line:
                yield " ".join(line), range(start, start + len(line))
            if 0 < len(line) < 50:
                short_line_lengths.append(len(line))
            else:
                if sum(short_line_lengths) >= 50 and max(
                    short_line_lengths
                ) < 0.8 * sum(short_line_lengths):
                    yield " ".join(
                        words[start - sum(short_line_lengths) : start]
                    ), range(start - sum(short_line_lengths), start)
                short_line_lengths = []
            start += len(line)

    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, list(extract_passages(text)))
        for doc_id, text in rows
    ]
    ranks_by_passage = defaultdict(set)
    for rank, passages in ranked_docs:
        for passage, _ in passages:
            ranks_by_passage[passage].add(rank)
    clusters = group_similar_paragraphs(
        [passage for passage in ranks_by_passage if isinstance(passage, str)]
    )
    ranks_by_passage.update(
        {
            passage: set().union(*map(ranks_by_passage.get, cluster))
            for passage, cluster in clusters.items()
        }
    )
    for (doc_id, text), (rank, passages) in zip(rows, ranked_docs):
        repeated = positions_in_long_spans(
            {
                pos
                for passage, span in passages
                if len(ranks_by_passage[passage]) > 1
                for pos in span
            }
        )
        removed = positions_in_long_spans(
            {
                pos
                for passage, span in passages
                if min(ranks_by_passage[passage]) < rank
                for pos in span
            }
        )
        remaining_words = [
            word
            for pos, word in enumerate(brute_force.words(text))
            if pos not in removed
        ]
        yield doc_id, " ".join(remaining_words), len(repeated), len(removed)


def collect_result_rows(result_df):
    return [
        (
            row.doc_id,
            " ".join(brute_force.words(row.text)),
            row.repeated_words,
            row.removed_words,
        )
        for row in result_df.collect()
    ]


def test_query_matches_brute_force(spark, corpus):
    expected = expected_rows(read_table(corpus, "documents", "doc_id", "text"))
    assert_same_rows(
        collect_result_rows(queries.repeated_passages(spark, corpus)), list(expected)
    )


def test_matches_hand_computed_results(spark, many_tasks):
    paragraph = generate_text("paragraph", 90)
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 49)
    words = paragraph.split()
    edited_paragraph = " ".join([*words[:45], "other", *words[46:]])
    cases = {
        1: (
            f"First\n{paragraph}\n{generate_text(1, 200)} {passage}\nx\n{short_passage}",
            None,
            140,
            [],
        ),
        2: (f"Top\n{edited_paragraph}\nBottom", "Top\nBottom", 90, [(1, 91)]),
        3: (
            f"{generate_text(3, 300)} Before {passage}\nAfter",
            f"{generate_text(3, 300)} Before\nAfter",
            50,
            [(301, 351)],
        ),
        4: (passage.replace(" ", "\n") + " Tail", "Tail", 50, [(0, 50)]),
        5: (f"y\n{short_passage}\nz", None, 0, []),
        6: (f"{generate_text(6, 60)}\n{generate_text(6, 60)}", None, 0, []),
        7: (generate_text("copy", 60), None, 60, []),
        8: (generate_text("copy", 60), "", 60, [(0, 60)]),
        None: (generate_text("copy", 60), "", 60, [(0, 60)]),
        9: (None, None, 0, []),
    }
    rows = [(doc_id, case[0]) for doc_id, case in cases.items()] * 2
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_df(spark, rows), "removed_words")
    )
    actual = [
        (row.doc_id, row.text, row.repeated_words, *map(tuple, row.removed_spans))
        for row in result_df.collect()
    ]
    expected = [
        (
            doc_id,
            text if deduplicated_text is None else deduplicated_text,
            n_repeated,
            *spans,
        )
        for doc_id, (text, deduplicated_text, n_repeated, spans) in cases.items()
    ]
    assert_same_rows(actual, expected * 2)
    assert_extra_columns_preserved(result_df)


def test_detects_near_duplicate_passages_of_short_lines(spark):
    lines = [generate_text(f"line {size}", size) for size in (25, 48, 2, 21)]
    words = lines[1].split()
    edited_line = " ".join([*words[:20], "two", "others", *words[22:]])
    before = generate_text("before", 30)
    after = generate_text("after", 30)
    cases = {
        1: (lines, 96, []),
        # The edited line alone is below the similarity threshold, but the four lines together meet it.
        2: ([lines[0], edited_line, *lines[2:]], 96, [(0, 96)]),
        # These lines are reordered, extended and surrounded by other text, so they only match individually.
        3: (
            [before, f"{lines[3]} more", lines[2], f"{lines[0]} still", after],
            50,
            [(30, 80)],
        ),
        4: (
            [
                generate_text(4, 30),
                lines[0],
                lines[2],
                f"{lines[3]} again",
                generate_text(5, 30),
            ],
            0,
            [],
        ),
    }
    result_df = remove_repeated_passages(
        create_df(
            spark, [(doc_id, "\n".join(case[0])) for doc_id, case in cases.items()]
        )
    )
    actual = {
        row.doc_id: (row.repeated_words, list(map(tuple, row.removed_spans)))
        for row in result_df.collect()
    }
    assert actual == {doc_id: case[1:] for doc_id, case in cases.items()}


def create_single_bucket_df(spark, texts):
    """Create a DataFrame of paragraphs in a single LSH bucket, with the first as the most frequent."""
    rows = [
        (node, text.encode(), len(text.split()), [7], 1 + (node == 0))
        for node, text in enumerate(texts)
    ]
    return create_df(
        spark,
        rows,
        "node bigint, words binary, n_words int, buckets array<bigint>, uses bigint",
    )


@pytest.mark.parametrize("pivot", ["the original", "a stranger"])
def test_large_bucket_preserves_links_between_non_pivot_members(
    spark, many_tasks, pivot
):
    rng, texts = random.Random(0), [generate_text("root", 130)]
    for seed in range(200):
        parent = rng.choice(texts)
        truncated = " ".join(parent.split()[rng.randint(0, 8) : -rng.randint(1, 8)])
        texts.append(
            apply_random_edits(parent, seed, rng.randint(1, 4))
            if seed % 3
            else truncated
        )
    texts = list(
        dict.fromkeys([generate_text("stranger", 60)] * (pivot == "a stranger") + texts)
    )
    link_rows = find_verified_links(
        create_single_bucket_df(spark, texts), 5, 0.8, block_words=2000
    ).collect()
    links = {frozenset(texts[node] for node in link) for link in link_rows}
    expected = group_similar_paragraphs(texts)
    assert 10 < len(set(map(frozenset, expected.values()))) < 100
    assert (
        brute_force.connected_components(texts, lambda *pair: frozenset(pair) in links)
        == expected
    )


@pytest.mark.parametrize("kind", ["edited copies", "shared boilerplate"])
def test_large_bucket_avoids_all_pairs_comparison(spark, kind):
    original = generate_text("original", 80)
    variants = [
        (
            apply_random_edits(original, seed, 1 + seed % 4)
            if kind == "edited copies"
            else f"{original} {generate_text(seed, 40)}"
        )
        for seed in range(1000)
    ]
    with patch.object(minhash, "_grids", wraps=minhash._grids) as grids_spy:
        find_verified_links(
            create_single_bucket_df(spark, [original, *variants]),
            5,
            0.8,
            block_words=2000,
        )
    assert minhash._grids(*grids_spy.call_args.args).count() < len(variants) / 10


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.99)
    rng = np.random.default_rng(0)

    def collision_rate(n_shared):
        shingles = rng.integers(2**64, size=(2000, 100), dtype=np.uint64)
        return (
            (
                banding.keys(shingles[:, : 50 + n_shared // 2])
                == banding.keys(shingles[:, 50 - n_shared // 2 :])
            )
            .any(1)
            .mean()
        )

    assert collision_rate(80) > 0.98 and collision_rate(20) < 0.02
    with pytest.raises(ValueError, match="recall"):
        Banding.tuned(0.01, 0.999)
