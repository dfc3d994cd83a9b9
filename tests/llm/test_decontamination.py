import random
import re

import duckdb
import pytest

from cellmeter.llm import queries, sql
from cellmeter.llm.decontamination import drop_contaminated, with_contamination
from cellmeter.session import settings
from tests.llm import brute_force
from tests.llm.support import (
    assert_no_python,
    assert_extra_columns_preserved,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, assert_same_table

BENCHMARK_SCHEMA = "item_id bigint, text string"
OUTPUT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute_force.ascii_lower(text))


def expected_row(doc_id, text, items, window_words):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngram_size = min(len(words(item_text)), window_words)
        item_ngrams = (
            set(brute_force.ngrams(words(item_text), ngram_size)) if ngram_size else ()
        )
        for start, ngram in enumerate(brute_force.ngrams(doc_words, ngram_size)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def test_query_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        assert_same_table(
            queries.benchmark_contamination(spark, corpus),
            connection.sql(sql.BENCHMARK_CONTAMINATION),
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_dense_overlaps_match_brute_force_with_and_without_broadcast(
    spark, many_tasks, broadcast_bytes
):
    rng = random.Random(1)

    def make_random_text(length):
        return "".join(
            rng.choice(["a", "B", "b", "é", "É", "7"])
            + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    items = [
        (item_id, make_random_text(length))
        for item_id, length in enumerate([0, 1, 2, 3, 4, 5, 9, 30, 30])
    ]
    rows = [(doc_id, make_random_text(rng.randint(0, 60))) for doc_id in range(200)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = with_contamination(
            create_df(spark, rows),
            create_df(spark, items, BENCHMARK_SCHEMA),
            5,
            broadcast_bytes=broadcast_bytes,
        )
        assert sorted(map(tuple, result_df.drop("text").collect())) == [
            expected_row(*row, items, 5) for row in rows
        ]


def test_only_non_alphanumeric_ascii_separates_words(spark):
    chars = [
        *map(chr, range(256)),
        "\N{EM SPACE}",
        "\N{KELVIN SIGN}",
        "\N{GRINNING FACE}",
    ]
    texts = [f"{char}One{char * 2}two{char}" for char in chars] + ["", None]
    rows = list(enumerate(texts)) * 2
    items = [(1, "one two"), (2, None), (3, "")]
    result_df = with_contamination(
        create_df(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    ).drop("text")
    assert sorted(map(tuple, result_df.collect())) == sorted(
        expected_row(*row, items, 13) for row in rows
    )


def test_split_regex_has_no_character_ranges(spark, capsys):
    docs = create_df(spark, [(1, "one two")]).repartition(1)
    with_contamination(docs, create_df(spark, [(1, "one")], BENCHMARK_SCHEMA)).explain()
    char_classes = re.findall(r"split\(.*?\[(.*?)\]", capsys.readouterr().out)
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_contamination_threshold_is_five_percent_of_words(spark):
    item_text = generate_text("item", 13)
    rows = [
        (1, f"{item_text} {generate_text(1, 247)}"),
        (2, f"{generate_text(2, 248)} {item_text}"),
        (3, generate_text("item", 12)),
        (4, None),
        (None, item_text),
    ]
    docs = with_conflicting_columns(create_df(spark, rows * 2), *OUTPUT_COLUMNS)
    benchmark_df = create_df(spark, [(1, item_text)], BENCHMARK_SCHEMA)
    result_df = with_contamination(docs, with_conflicting_columns(benchmark_df))
    expected = [
        (1, 13, True),
        (2, 13, False),
        (3, 0, False),
        (4, 0, False),
        (None, 13, True),
    ]
    assert_same_rows(result_df.select("doc_id", "n_hit", "contaminated"), expected * 2)
    assert_extra_columns_preserved(result_df)
    assert_no_python(result_df)
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id"), [(2,), (3,), (4,)] * 2)


def test_lower_min_containment_matches_one_changed_word_at_any_position(spark):
    item_words = generate_text("item", 13).split()
    rows = [
        (pos, " ".join([*item_words[:pos], "changed", *item_words[pos + 1 :]]))
        for pos in range(13)
    ]
    rows.append(
        (
            13,
            " ".join(
                [*item_words[:3], "two", *item_words[4:9], "changes", *item_words[10:]]
            ),
        )
    )
    result_df = with_contamination(
        create_df(spark, rows),
        create_df(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA),
        min_containment=0.7,
    )
    assert_same_rows(
        result_df.select("doc_id", "contaminated"),
        [(doc_id, doc_id < 13) for doc_id in range(14)],
    )


def test_handles_highly_repeated_ngram_shared_by_many_items(spark):
    benchmark_df = create_df(
        spark,
        [(item_id, "a " * 13 + f"own{item_id}") for item_id in range(300)],
        BENCHMARK_SCHEMA,
    )
    result_df = with_contamination(create_df(spark, [(1, "a " * 60_000)]), benchmark_df)
    assert result_df.select(*OUTPUT_COLUMNS).collect() == [
        (60_000, 60_000, list(range(300)), True)
    ]
