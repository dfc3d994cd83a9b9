import math
from collections import Counter

import numpy as np
import pytest

from cellmeter.llm import queries
from cellmeter.llm.cross_entropy import ORDER, SMOOTHING, cross_entropy_difference
from tests.llm import brute_force
from tests.llm.support import (
    create_df,
    make_edge_case_rows,
    generate_text,
    read_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def expected_scores(rows, target_ids, order=ORDER):
    word_counts = Counter(word for _, text in rows for word in brute_force.words(text))

    def extract_ngrams(text):
        tokens = [
            word if word_counts[word] > 1 else "<unknown word>"
            for word in brute_force.words(text)
        ]
        return brute_force.ngrams(
            ["<end mark>"] * (order - 1) + tokens + ["<end mark>"], order
        )

    def count_ngrams(texts):
        ngram_counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in extract_ngrams(text)
            for start in range(order)
        )
        return ngram_counts, Counter(ngram[:-1] for ngram in ngram_counts.elements())

    def compute_loss(text, model, in_training_set, smoothing):
        (ngram_counts, context_counts), (doc_ngram_counts, doc_context_counts) = (
            model,
            count_ngrams([text] * in_training_set),
        )
        token_losses = []
        for ngram in extract_ngrams(text):
            probability = 1 / vocab_size
            for suffix in (ngram[start:] for start in reversed(range(order))):
                context_count = (
                    context_counts[suffix[:-1]] - doc_context_counts[suffix[:-1]]
                )
                probability = (
                    ngram_counts[suffix]
                    - doc_ngram_counts[suffix]
                    + smoothing * probability
                ) / (context_count + smoothing)
            token_losses.append(-math.log2(probability))
        return math.fsum(token_losses) / len(token_losses)

    vocab_size = 2 + sum(count > 1 for count in word_counts.values())
    target_model = count_ngrams([text for doc_id, text in rows if doc_id in target_ids])
    general_model = count_ngrams([text for _, text in rows])
    scale = general_model[1][()] / target_model[1][()] if target_model[1] else 1
    losses = [
        (
            compute_loss(text, target_model, doc_id in target_ids, SMOOTHING),
            compute_loss(text, general_model, True, SMOOTHING * scale),
        )
        for doc_id, text in rows
    ]
    return [
        (doc_id, len(extract_ngrams(text)), *pair, pair[0] - pair[1])
        for (doc_id, text), pair in zip(rows, losses)
    ]


def assert_same_scores(actual_df, expected):
    assert_same_rows(
        *[
            sorted(rows, key=lambda row: row[2:])
            for rows in (actual_df.collect(), expected)
        ],
        tolerance=1e-7,
    )


def test_query_matches_brute_force(spark, corpus):
    good_ids = {
        doc_id
        for doc_id, quality in read_table(corpus, "labels", "doc_id", "quality")
        if quality == 1
    } - {None}
    expected = expected_scores(
        read_table(corpus, "documents", "doc_id", "text"), good_ids
    )
    assert_same_scores(queries.language_model_scores(spark, corpus), expected)


@pytest.mark.parametrize(
    ("order", "target"), [(1, {6, 11}), (2, set()), (3, {1, 6, *range(10, 30)})]
)
def test_scores_are_independent_of_block_and_shard_size(
    spark, many_tasks, order, target
):
    rows = make_edge_case_rows()[:-1] + [
        (doc_id, generate_text(doc_id % 25, 3 * doc_id)) for doc_id in range(10, 60)
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "score", "n_tokens")
    target_ids_df = create_df(
        spark, [(doc_id,) for doc_id in [*target, *target, None]], "doc_id bigint"
    )
    actual_df = cross_entropy_difference(
        docs, target_ids_df, order, block_tokens=300, shard_tokens=400
    )
    assert_same_scores(actual_df, expected_scores(rows, target, order))


def test_large_vocabulary_includes_every_repeated_word(spark):
    texts = [
        " ".join(f"w{line}_{pos}" for pos in range(7000 + line)) for line in range(20)
    ]
    rows = list(enumerate([*texts, *texts, "used once"]))
    actual_df = cross_entropy_difference(
        create_df(spark, rows),
        create_df(spark, [(0,)], "doc_id bigint"),
        shard_tokens=50_000,
    )
    assert_same_rows(actual_df.collect(), expected_scores(rows, {0}), tolerance=1e-7)


def test_scores_are_unchanged_when_ids_are_too_large_to_bit_pack(spark):
    rows = [(doc_id, generate_text(doc_id % 4, 3 * doc_id)) for doc_id in range(10)]
    # The ID stride equals the shard count, which exceeds 100 million here.
    actual_df = cross_entropy_difference(
        create_df(spark, rows),
        create_df(spark, [(5,)], "doc_id bigint"),
        3,
        shard_tokens=1e-6,
    )
    assert_same_scores(actual_df, expected_scores(rows, {5}, 3))


def test_held_out_good_documents_score_lower_than_bad_documents(spark, sample_corpus):
    labels = dict(read_table(sample_corpus, "labels", "doc_id", "quality"))
    target_ids = {
        doc_id for doc_id, quality in labels.items() if quality and doc_id % 4
    }
    docs = spark.read.parquet(f"{sample_corpus}/documents.parquet")
    scored_rows = cross_entropy_difference(
        docs, create_df(spark, zip(target_ids), "doc_id bigint")
    ).collect()
    bad_scores, good_scores = (
        [
            row.score
            for row in scored_rows
            if labels.get(row.doc_id) == label and row.doc_id not in target_ids
        ]
        for label in (0, 1)
    )
    assert np.mean(np.less.outer(good_scores, bad_scores)) > 0.8


def test_rejects_order_that_overflows_64_bit_keys(spark):
    with pytest.raises(ValueError, match="order"):
        cross_entropy_difference(create_df(spark, []), create_df(spark, []), order=4)
