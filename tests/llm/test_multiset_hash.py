import pytest
from pyspark.sql import functions as F

from cellmeter.llm.multiset_hash import (
    fingerprint,
    estimate_similarity,
    update_fingerprint,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def compute_fingerprints(spark, *texts):
    return [
        value
        for _, value in sorted(
            create_df(spark, enumerate(texts)).select("doc_id", fingerprint()).collect()
        )
    ]


def generate_paragraphs(seeds):
    return "\n".join(generate_text(seed, 12) for seed in seeds)


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    baseline, *variants = compute_fingerprints(
        spark,
        "a\nb\nc",
        "c\na\nb",
        "\nb\n\nc\na\n",
        "a\nb\nc\nc",
        "a\nb",
        "a\nbc",
        "A\nb\nc",
    )
    assert [variant == baseline for variant in variants] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_null_and_empty_texts_hash_to_all_zeros(spark):
    assert [set(value) for value in compute_fingerprints(spark, None, "", "\n\n")] == [
        {"0"}
    ] * 3


def test_incremental_update_matches_full_rehash(spark):
    edits = [
        ("a\nb\nc", "b", "x\ny", "a\nx\ny\nc"),
        ("a\na", "a", None, "a"),
        ("a", "a", "", None),
        (None, None, "new", "new"),
        (
            "same\n" * 40_000 + generate_paragraphs(range(5000)),
            "same\n" * 39_999,
            None,
            "same\n" + generate_paragraphs(range(5000)),
        ),
    ]
    df = create_df(
        spark, edits, "text string, removed string, inserted string, edited string"
    )
    df = df.withColumn("before", F.when(F.col("text").isNotNull(), fingerprint()))
    assert df.filter(
        update_fingerprint("before", "removed", "inserted") == fingerprint("edited")
    ).count() == len(edits)


@pytest.mark.parametrize("shared", [0, 10, 20, 30, 40])
def test_estimate_approximates_paragraph_jaccard_similarity(spark, shared):
    pair_df = create_df(
        spark,
        [
            (
                generate_paragraphs(range(40)),
                generate_paragraphs(range(40 - shared, 80 - shared)),
            )
        ],
        "one string, other string",
    )
    (similarity,) = (
        pair_df.select(fingerprint("one").alias("a"), fingerprint("other").alias("b"))
        .select(estimate_similarity("a", "b"))
        .first()
    )
    assert similarity == pytest.approx(
        shared / (80 - shared), abs=0.12 if shared < 40 else 0
    )


def test_edge_case_rows_are_fingerprinted_by_text(spark):
    df = with_conflicting_columns(create_df(spark, make_edge_case_rows())).withColumn(
        "fingerprint", fingerprint()
    )
    actual = df.select(
        "text",
        "fingerprint",
        estimate_similarity("fingerprint", "fingerprint").alias("own"),
    ).collect()
    assert len(actual) == len(make_edge_case_rows()) and {
        row.own for row in actual
    } == {1.0}
    assert len({row.fingerprint for row in actual}) == len(
        {row.text or "" for row in actual}
    )
    assert_extra_columns_preserved(df, "fingerprint")


def test_handles_empty_input_and_does_not_shuffle(spark):
    hashed_df = spark.range(0).selectExpr("string(id) AS text").select(fingerprint())
    assert hashed_df.collect() == [] and "Exchange" not in get_executed_plan(hashed_df)
