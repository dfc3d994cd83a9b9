import zlib
from itertools import combinations

import numpy as np
import pytest

from cellmeter.llm import queries, tables
from cellmeter.llm.factorisation import FactorisationMachine
from cellmeter.llm.quality import fit_quality_model
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_df,
    make_edge_case_rows,
    generate_text,
    read_table,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_scores_every_row(spark, corpus):
    actual = queries.quality_scores(spark, corpus).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [
            (doc_id, is_held_out(doc_id))
            for (doc_id,) in read_table(corpus, "documents", "doc_id")
        ],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_corpus, tmp_path):
    labels = dict(read_table(sample_corpus, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, sample_corpus).collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scores
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )
    write_table(
        tmp_path,
        "documents",
        read_table(sample_corpus, "documents", "doc_id", "text")[::-1],
        tables.DOCUMENTS_SCHEMA,
    )
    write_table(
        tmp_path,
        "labels",
        [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()],
        tables.LABELS_SCHEMA,
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=30), rng.normal(size=(30, 4)) / 3)
    features = dict(zip(rng.permutation(30)[:12], rng.random(12)))
    margin = sum(model.weights[index] * value for index, value in features.items())
    margin += sum(
        model.factors[i] @ model.factors[j] * features[i] * features[j]
        for i, j in combinations(features, 2)
    )
    assert model.probability(
        (np.array(list(features)), np.array(list(features.values())))
    ) == pytest.approx(1 / (1 + np.exp(-margin)))


def test_learns_interaction_between_word_and_section(spark):
    rows = [
        (doc_id, ("code", "verse")[doc_id % 2], ("manual", "poetry")[doc_id // 2 % 2])
        for doc_id in range(200)
    ]
    documents_df = create_df(spark, rows, "doc_id bigint, text string, section string")
    labels = [(doc_id, int(doc_id % 2 == doc_id // 2 % 2)) for doc_id in range(200)]
    model = fit_quality_model(
        documents_df,
        create_df(spark, labels[:160], LABEL_SCHEMA),
        metadata=["section"],
        max_examples=100,
    )
    assert_same_rows(
        model.with_scores(documents_df).selectExpr("doc_id", "int(score > 0.5)"), labels
    )


def test_scores_one_half_and_keeps_all_rows_without_valid_labels(spark):
    documents_df = with_conflicting_columns(
        create_df(spark, make_edge_case_rows()), "score", "quality"
    )
    model = fit_quality_model(
        documents_df,
        create_df(spark, [(4, 0), (4, 1), (None, 0), (5, None), (99, 0)], LABEL_SCHEMA),
    )
    assert_same_rows(
        model.with_scores(documents_df).select("score"),
        [(0.5,)] * len(make_edge_case_rows()),
    )
    assert_same_rows(model.keep_good(documents_df), documents_df)
    assert_extra_columns_preserved(model.with_scores(documents_df))


def test_filters_out_long_text_with_trailing_spam(spark):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 200)
                if doc_id % 2
                else "BUY!! NOW$$$ " * (50 + doc_id)
            ),
        )
        for doc_id in range(60)
    ]
    model = fit_quality_model(
        create_df(spark, rows),
        create_df(spark, [(doc_id, doc_id % 2) for doc_id in range(60)], LABEL_SCHEMA),
    )
    unseen_df = create_df(
        spark,
        [
            (1, generate_text("new", 20_000)),
            (2, generate_text("new", 20_000) + " BUY!! NOW$$$" * 200_000),
        ],
    )
    assert_same_rows(model.keep_good(unseen_df).select("doc_id"), [(1,)])
