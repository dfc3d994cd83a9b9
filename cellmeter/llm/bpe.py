"""Byte-level BPE as a tree reduction over a monoid of token sequences.

Two tokens are *compatible* if running BPE on their concatenated bytes yields the same two tokens. A
sequence is the encoding of its bytes if and only if all adjacent pairs are compatible: the first merge
to cross a boundary would also cross it in that pair alone. Two encodings can therefore be joined by
re-encoding a window around their boundary, expanding it until both ends are compatible with the tokens
outside, which are then final. This join is associative, so a piece is encoded by joining its encoded halves.
"""

import base64
import heapq
import os
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm.columns import text_bytes, text_or_empty, with_derived_columns
from cellmeter.llm.tasks import broadcast, slice_batches

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenizes text into independently encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_BYTES = 4
LEAF_TOKENS = 4096
# A repeated character merges into tokens with power-of-two lengths of up to this many bytes. Splitting long
# pieces at a multiple of it keeps those tokens aligned; any other split point would shift all later tokens.
_CUT_GRID = 128
_UNASSIGNED_PLACEHOLDER = "\uffff"
_PIECE_CACHE_SIZE = 1 << 19
_NODE_CACHE_SIZE = 1 << 18
_MAX_CACHE_KEY_LENGTH = 64

Tokens = tuple[int, ...]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file of base64-encoded tokens and their ranks. Defaults to `RANKS_FILE` in `$TOKENIZER_DIR`."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def find_chars_unknown_to_tiktoken() -> set[str]:
    """Return letters and numbers recognized by `regex` but not by `tiktoken`, whose Unicode tables may be older."""
    char_class = r"[\p{L}\p{N}]"
    all_chars = (
        array("I", range(sys.maxunicode + 1)).tobytes().decode("utf-32", "ignore")
    )
    regex_chars = "".join(regex.findall(f"{char_class}+", all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # Encoding drops any characters that the pattern does not match.
    encoding = tiktoken.Encoding(
        "sieve", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return set(regex_chars) - set(
        encoding.decode(encoding.encode_ordinary(regex_chars))
    )


class _UnassignedCharacterError(Exception):
    """Raised when a piece contains a character that the split pattern must treat as unassigned."""


class _BoundedCache(dict):
    """Memoizes a function for short keys, evicting all entries when the cache is full."""

    def __init__(self, function: Callable, capacity: int):
        self.function, self.capacity = function, capacity

    def __missing__(self, key):
        result = self.function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = result
        return result


class TreeCodec:
    """Encodes and decodes individual texts within a Spark task. Special tokens are not supported.

    The split pattern treats `unassigned` characters as unassigned code points, so they are neither letters nor numbers.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        unassigned: Iterable[str] = (),
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._bytes_of = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._unassigned = frozenset(unassigned)
        self._stand_ins = dict.fromkeys(
            map(ord, self._unassigned), _UNASSIGNED_PLACEHOLDER
        )
        self._pieces = _BoundedCache(self._encode_usual_piece, _PIECE_CACHE_SIZE)
        self._nodes = _BoundedCache(self._reduce, _NODE_CACHE_SIZE)
        self._windows = _BoundedCache(self._merge, _NODE_CACHE_SIZE)

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE: repeatedly merge the adjacent pair with the lowest rank, leftmost first."""
        size, ranks = len(data), self._ranks
        end_by_start = dict(enumerate(range(1, size + 1)))
        start_by_end = dict(enumerate(range(size), 1))
        merge_heap = [
            (ranks[data[i : i + 2]], i, i + 2)
            for i in range(size - 1)
            if data[i : i + 2] in ranks
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            if end_by_start.get(end_by_start.get(start)) != end:
                continue
            del end_by_start[end_by_start[start]]
            end_by_start[start], start_by_end[end] = end, start
            for low, high in (
                (start_by_end.get(start), end),
                (start, end_by_start.get(end)),
            ):
                if low is not None and high is not None and data[low:high] in ranks:
                    heapq.heappush(merge_heap, (ranks[data[low:high]], low, high))
        return tuple(ranks[data[start:end]] for start, end in end_by_start.items())

    def _reencoded(self, tokens: Tokens) -> Tokens:
        return self._windows[b"".join(map(self._bytes_of.__getitem__, tokens))]

    def _seam_holds(self, left: Tokens, right: Tokens) -> bool:
        if not left or not right:
            return True
        return self._windows[self._bytes_of[left[-1]] + self._bytes_of[right[0]]] == (
            left[-1],
            right[0],
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two byte strings into the encoding of their concatenation."""
        window, step = (), 1
        left_compatible = right_compatible = self._seam_holds(left, right)
        while not (left_compatible and right_compatible):
            if not left_compatible:
                left, window = left[:-step], left[-step:] + window
            if not right_compatible:
                window = window + right[:step]
                right = right[step:]
            window, step = self._reencoded(window), 2 * step
            left_compatible = self._seam_holds(left, window)
            right_compatible = self._seam_holds(window, right)
        return left + window + right

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) <= LEAF_BYTES:
            return self._windows[data]
        middle = len(data) // (2 * _CUT_GRID) * _CUT_GRID or len(data) // 2
        return self.join(self._nodes[data[:middle]], self._nodes[data[middle:]])

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        return array(
            "i", [self._ranks[data]] if data in self._ranks else self._reduce(data)
        ).tobytes()

    def _encode_usual_piece(self, piece: str) -> bytes:
        if not (piece.isascii() or self._unassigned.isdisjoint(piece)):
            raise _UnassignedCharacterError
        return self._encode_piece(piece)

    def _encode_text(self, text: str) -> bytes:
        """Encode one text, checking for unassigned characters only on cache misses to avoid an extra pass."""
        try:
            return b"".join(
                map(
                    self._pieces.__getitem__,
                    self._pattern.findall(text, concurrent=False),
                )
            )
        except _UnassignedCharacterError:
            matches = self._pattern.finditer(text.translate(self._stand_ins))
            return b"".join(
                self._encode_piece(text[match.start() : match.end()])
                for match in matches
            )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token IDs of each text."""
        ids, offsets = array("i"), [0]
        for text in texts:
            ids.frombytes(self._encode_text(text))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            offsets,
            pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)]),
        )

    @cached_property
    def _vocabulary(self) -> pa.BinaryArray:
        return pa.array(
            map(self._bytes_of.get, range(max(self._bytes_of) + 1)), pa.binary()
        )

    def _concatenated(self, ids: pa.Array) -> bytes:
        if len(ids) > LEAF_TOKENS:
            return self._concatenated(ids[: len(ids) // 2]) + self._concatenated(
                ids[len(ids) // 2 :]
            )
        tokens = self._vocabulary.take(ids)
        if tokens.null_count:
            raise IndexError("a token id is null or not in the vocabulary")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def decode(self, rows: pa.ListArray) -> pa.BinaryArray:
        """Decode each row's token IDs to bytes by recursive halving. An unknown ID raises `IndexError`."""
        return pa.array(
            [self._concatenated(row.values) if row.is_valid else b"" for row in rows],
            pa.binary(),
        )


def _pack_token_ids(rows: pa.ListArray) -> pa.BinaryArray:
    byte_offsets = rows.offsets.to_numpy() * rows.type.value_type.byte_width
    ids = rows.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )


def _apply_text_udf(
    function: Callable[[list[str]], pa.Array], return_type: str, text_col: str
) -> Column:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (function(texts.to_pylist()) for texts in slice_batches(batches))

    # Mark the UDF as nondeterministic so the optimizer does not duplicate the call for each use of its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        F.make_valid_utf8(text_or_empty(text_col))
    )


class Tokenizer:
    """Tokenization column functions backed by a fixed-size vocabulary that is broadcast once.

    They run row by row without a shuffle. Null or empty text yields no tokens, and invalid UTF-8 is read as U+FFFD.
    Letters and numbers are classified as in `tiktoken`, so both produce the same token IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        self._codec = broadcast(
            spark, TreeCodec(ranks, pattern, find_chars_unknown_to_tiktoken())
        )

    def encode(self, text_col: str = "text") -> Column:
        """Encode a text column as token IDs."""
        return _apply_text_udf(
            lambda texts: self._codec.value.encode(texts), "array<int>", text_col
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to binary, since tokens may end mid-character. A null array decodes to empty bytes."""

        def decode(rows: pa.Array) -> pa.Array:
            return self._codec.value.decode(rows)

        return F.arrow_udf(decode, "binary")(ids)

    def round_trip(self, text_col: str = "text") -> Column:
        """Encode and decode a text column in one pass, returning a struct of `ids`, `packed` and `decoded`.

        `packed` holds the IDs as little-endian unsigned 32-bit integers, the format that training loaders memory-map.
        """

        def encode_and_decode(texts: list[str]) -> pa.Array:
            ids = self._codec.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, _pack_token_ids(ids), self._codec.value.decode(ids)],
                ["ids", "packed", "decoded"],
            )

        return _apply_text_udf(
            encode_and_decode, "ids array<int>, packed binary, decoded binary", text_col
        )

    def with_tokens(self, documents: DataFrame) -> DataFrame:
        """Add `token_ids`, `n_tokens` and `round_trips`, which is true if the IDs decode to the original text.

        Every row is tokenized, including duplicates. Existing columns with these names are overwritten.
        """
        return with_derived_columns(
            documents,
            self.round_trip(),
            lambda result: {
                "token_ids": result.ids,
                "n_tokens": F.size(result.ids).cast("long"),
                "round_trips": result.decoded == text_bytes(),
            },
        )
