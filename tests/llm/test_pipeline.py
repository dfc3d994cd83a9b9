"""Test the corpus pipeline on synthetic documents, including cases designed to trigger each stage."""

import pytest

import corpus_pipeline
from cellmeter.llm import tables
from tests.llm.support import (
    assert_extra_columns_preserved,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_table,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_produce_expected_output_and_interrupted_run_resumes(
    spark, tmp_path, monkeypatch
):
    clean = {i: generate_text(i, 100 + 100 * i) for i in range(30)}
    spam = {100 + i: "BUY!! NOW$$$ " * (40 + 30 * i) for i in range(30)}
    duplicates = {200: clean[3], 201: apply_random_edits(clean[29], 0, 1)}
    contaminated = {300: f"{generate_text(300, 100)} {generate_text('item', 30)}"}
    pii = {400: f"{generate_text(400, 100)} jane@example.org"}
    texts = clean | spam | duplicates | contaminated | pii
    write_table(
        tmp_path,
        "documents",
        [(doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()],
        tables.DOCUMENTS_SCHEMA,
    )
    write_table(
        tmp_path,
        "labels",
        [(doc_id, int(doc_id in clean)) for doc_id in clean | spam],
        tables.LABELS_SCHEMA,
    )
    write_table(
        tmp_path,
        "benchmark",
        [(1, generate_text("item", 30))],
        "item_id bigint, text string",
    )
    stages = corpus_pipeline.STAGES
    output_dir = str(tmp_path / "out")

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2])
    corpus_pipeline.run(spark, str(tmp_path), output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in stages[:2]] + stages[2:]
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    remaining_ids = set(texts)
    for stage_dir, dropped in zip(
        sorted(tmp_path.glob("out/[0-9]*")), (spam, duplicates, contaminated, {})
    ):
        stage_df = spark.read.parquet(str(stage_dir))
        remaining_ids = remaining_ids - set(dropped)
        assert stage_df.columns == COLUMNS
        assert_same_rows(stage_df.select("doc_id"), list(zip(remaining_ids)))
    expected_texts = clean | {400: f"{generate_text(400, 100)} [EMAIL]"}
    expected = [
        (doc_id, text, "xx", "web", len(text), True)
        for doc_id, text in expected_texts.items()
    ]
    assert_same_rows(
        result_df.filter("n_tokens = size(token_ids)").select(*COLUMNS, "round_trips"),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "dropped_ids"),
    [
        ("quality", []),
        ("near_duplicates", [2, 3, None, 6]),
        ("decontamination", [4, 6, 6]),
        ("personal_data", []),
        ("tokens", []),
    ],
)
def test_stages_handle_edge_cases_conflicting_columns_and_empty_input(
    spark, odd_corpus, empty_corpus, name, dropped_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(
        tables.read_documents(spark, odd_corpus), "score", "contaminated", "pii_spans"
    )
    result_df = stage(
        spark, docs, empty_corpus if name == "quality" else odd_corpus
    ).cache()
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert_same_rows(
        [*result_df.select("doc_id").collect(), *zip(dropped_ids)],
        [row[:1] for row in make_edge_case_rows()],
    )
    assert_extra_columns_preserved(result_df)
    result_df.unpersist()
    assert (
        stage(spark, tables.read_documents(spark, empty_corpus), odd_corpus).collect()
        == []
    )


def test_pipeline_keeps_most_good_and_drops_most_bad_sample_documents(
    spark, sample_corpus
):
    rows = (
        corpus_pipeline.run(spark, sample_corpus)
        .select("doc_id", "text", "round_trips")
        .collect()
    )
    retained_ids = {row.doc_id for row in rows}
    labels = read_table(sample_corpus, "labels", "doc_id", "quality")
    good_retained, bad_retained = (
        [doc_id in retained_ids for doc_id, quality in labels if quality == label]
        for label in (1, 0)
    )
    assert sum(good_retained) > 0.85 * len(good_retained) and sum(
        bad_retained
    ) < 0.05 * len(bad_retained)
    assert len({row.text for row in rows}) == len(rows)
    assert all(row.round_trips and "@" not in row.text for row in rows)
