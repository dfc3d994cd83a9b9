import hashlib
import itertools
import random
import struct
import sys
from unittest.mock import patch

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm import queries
from cellmeter.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    TreeCodec,
    find_chars_unknown_to_tiktoken,
    read_ranks,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_df,
    get_executed_plan,
    read_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    return build_tiktoken_encoding(read_ranks())


@pytest.fixture(scope="module")
def codec():
    return TreeCodec(read_ranks(), unassigned=find_chars_unknown_to_tiktoken())


def test_digests_match_tiktoken(spark, corpus, library):
    def expected_row(doc_id, text):
        ids = library.encode_ordinary(text or "")
        hash_inputs = (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(data).hexdigest() for data in hash_inputs],
        )

    rows = read_table(corpus, "documents", "doc_id", "text")
    assert_same_rows(
        queries.token_round_trip(spark, corpus), [expected_row(*row) for row in rows]
    )


@settings(max_examples=400, deadline=None)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text(" \n\t\x1c\x85\xa0'stTe1.é")
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, library, text):
    ids = codec.encode([text])
    assert ids.to_pylist() == [library.encode_ordinary(text)]
    assert codec.decode(ids).to_pylist() == [text.encode()]


def test_all_letters_numbers_and_whitespace_match_tiktoken(codec, library):
    chars = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"{char}'s" for char in chars]
    encoded = zip(texts, codec.encode(texts).to_pylist())
    assert [text for text, ids in encoded if ids != library.encode_ordinary(text)][
        :5
    ] == []


def test_new_unicode_letters_match_tiktoken_on_executors(spark, library):
    # Both letters were added in Unicode 17.
    text = "it\u088f's a\ua7ce'll 12"
    ids = (
        create_df(spark, [(1, text)] * 6)
        .select(Tokenizer(spark, read_ranks()).encode())
        .collect()
    )
    assert ids == [(library.encode_ordinary(text),)] * 6


@pytest.mark.parametrize("unit", ["a", "ab", "=", "0", " ", "\n", "é", "<|endoftext|>"])
def test_long_repeated_sequences_match_tiktoken_and_round_trip(codec, library, unit):
    text = unit * 10_001
    ids = codec.encode([text])
    assert ids.to_pylist() == [library.encode_ordinary(text)]
    assert codec.decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize(
    ("lead", "unit"), [("", "a"), ("", "="), (" ", "="), ("1", "0")]
)
def test_long_repeated_sequence_is_not_remerged_at_every_level(
    codec, library, lead, unit
):
    text = lead + unit * 50_001
    with patch.object(codec._windows, "function", wraps=codec._merge) as merge_spy:
        assert codec.encode([text]).to_pylist() == [library.encode_ordinary(text)]
    assert sum(len(call.args[0]) for call in merge_spy.call_args_list) < 5 * len(text)


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_tiktoken_with_random_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 7)
        for letters in itertools.product(b"ab", repeat=size)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 80)
        )
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 120))) for _ in range(300)]
    assert TreeCodec(ranks).encode(texts).to_pylist() == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_rejects_invalid_vocabulary_and_token_ids(codec):
    with pytest.raises(ValueError, match="256 bytes"):
        TreeCodec({b"a": 0})
    for ids in ([10**6], [-1], [None]):
        with pytest.raises(IndexError):
            codec.decode(pa.array([ids], pa.list_(pa.int32())))


def test_handles_null_ids_invalid_utf8_and_conflicting_columns(spark):
    tokenizer = Tokenizer(spark, read_ranks())
    df = spark.range(1).selectExpr(
        "string(X'61FF') AS text", "CAST(NULL AS ARRAY<INT>) AS nothing"
    )
    encoded_df = tokenizer.with_tokens(
        with_conflicting_columns(df, "token_ids", "n_tokens")
    )
    decoded_df = encoded_df.select(
        tokenizer.decode(tokenizer.encode()), tokenizer.decode("nothing"), "round_trips"
    )
    assert tuple(decoded_df.first()) == (
        "a\N{REPLACEMENT CHARACTER}".encode(),
        b"",
        False,
    )
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert_extra_columns_preserved(encoded_df)
