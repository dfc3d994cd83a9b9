"""Score documents by cross-entropy difference (Moore and Lewis, 2010), using exact n-gram counts.

A target model and a background model share the same vocabulary, order and smoothing. A document is similar
to the target corpus if the target model predicts it better than the background model does.

The counts grow with the corpus, so they are neither collected nor broadcast. They are sharded as in Brants
et al., "Large Language Models in Machine Translation" (2007). Each block of documents sends every shard one
packed row of its distinct n-grams with their local counts, and receives the global counts in the same
order. Even the most frequent n-gram is therefore shuffled only once per block.

The vocabulary also grows with the corpus and is sharded in the same way: a block first sends the 64-bit
hashes of its distinct words, and receives their global ids.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cellmeter.llm.columns import text_or_empty
from cellmeter.llm.tasks import mix64, slice_batches, hash_words
from cellmeter.storage import materialize_with_metrics

ORDER = 2
MAX_ORDER = 3
MIN_WORD_COUNT = 2
# Dirichlet prior strength: the pseudo-count given to the next lower order in the target model.
SMOOTHING = 500.0
BLOCK_TOKENS = 1 << 19
SHARD_TOKENS = 1 << 21
# Ids start at 1 so that n-gram keys of different orders do not collide.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_BATCH_ROWS = 4096
_ENCODED_SCHEMA = pa.schema(
    dict.fromkeys(["block", "doc_id", "n_tokens"], pa.int64())
    | dict.fromkeys(["tokens", "keys", "counts"], pa.binary())
)
_REQUESTS_SCHEMA = "block long, shard long, keys binary, counts binary"
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "target_loss": pa.float64(),
        "background_loss": pa.float64(),
    }
)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the flattened words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    words = word_lists.flatten().view(pa.binary())
    # A blank text splits into one empty word.
    is_blank = pc.equal(pc.list_element(word_lists, 0), "").to_numpy(
        zero_copy_only=False
    )
    return (
        words.filter(pc.not_equal(words, b"")),
        word_lists.value_lengths().to_numpy() - is_blank,
    )


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Serialise numbers as byte planes (all first bytes, then all second, etc.) to improve shuffle compression."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack_byte_planes(
    column: pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of `_pack_byte_planes` arrays into the concatenated values and the length of each row."""
    planes = [
        np.frombuffer(row, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
        for row in column.to_pylist()
    ]
    return np.frombuffer(np.hstack(planes).T.tobytes(), dtype), np.array(
        [row.shape[1] for row in planes]
    )


def _ranks(counts: np.ndarray) -> np.ndarray:
    """Rank words from 0 by descending frequency, since small numbers compress best. Ties keep their order."""
    return np.argsort(np.argsort(-counts, kind="stable"))


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Tokenise documents and group consecutive rows into blocks of about `block_tokens`, regardless of `doc_id`."""
    token_offset = 0
    for batch in slice_batches(batches, _BATCH_ROWS):
        words, word_counts = _split_words(batch["text"])
        sizes = word_counts.astype(np.int64) + 1
        block_ids = (TaskContext.get().partitionId() << 32) + (
            token_offset + sizes.cumsum() - sizes
        ) // block_tokens
        token_offset += int(sizes.sum())
        word_lists = pa.LargeListArray.from_arrays(
            np.append(0, word_counts.cumsum()), words
        )
        tokenised = pa.record_batch([batch["doc_id"], word_lists], ["doc_id", "words"])
        for block_id, start, length in zip(
            *np.unique(block_ids, return_index=True, return_counts=True)
        ):
            yield int(block_id), tokenised.slice(start, length)


def _encode(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Encode texts as block-local token ids: 0 for the end token, and frequency rank plus 1 for each word.

    The first row of a block also holds the block's sorted word hashes as `keys`, and their `counts`.
    """
    for block_id, chunks in groupby(
        _split_into_blocks(batches, block_tokens), lambda chunk: chunk[0]
    ):
        rows = pa.Table.from_batches([batch for _, batch in chunks])
        doc_ids, word_lists = (column.combine_chunks() for column in rows.columns)
        words = word_lists.flatten().dictionary_encode()
        word_counts = word_lists.value_lengths().to_numpy()
        keys, word_to_key = np.unique(
            hash_words(words.dictionary.to_pylist()), return_inverse=True
        )
        key_indices = word_to_key[words.indices.to_numpy()]
        frequencies, sizes = np.bincount(key_indices).astype(np.int32), word_counts + 1
        tokens = np.insert(
            _ranks(frequencies).astype(np.int32)[key_indices] + 1,
            word_counts.cumsum(),
            0,
        )
        packed = list(map(_pack_byte_planes, np.split(tokens, sizes.cumsum()[:-1])))
        vocab_columns = [
            [_pack_byte_planes(values) if len(keys) else None]
            + [None] * (len(rows) - 1)
            for values in (keys, frequencies)
        ]
        yield pa.record_batch(
            [pa.repeat(block_id, len(rows)), doc_ids, sizes, packed, *vocab_columns],
            _ENCODED_SCHEMA,
        )


def _pack_by_shard(
    block_id: pa.Scalar, shard_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack a block's values into one row per shard. The values must already be sorted by shard."""
    unique_shards, offsets = np.unique(shard_ids, return_index=True)
    packed = {
        name: list(map(_pack_byte_planes, np.split(values, offsets[1:])))
        for name, values in columns.items()
    }
    return pa.table(
        {
            "block": pa.repeat(block_id, len(unique_shards)),
            "shard": unique_shards,
            **packed,
        }
    )


def _build_vocab_requests(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Range-partition words by hash, so that responses sorted by shard match the order of a block's keys."""
    for row in slice_batches(batches, 1):
        keys, _ = _unpack_byte_planes(row["keys"], np.uint64)
        counts, _ = _unpack_byte_planes(row["counts"], np.int32)
        shard_ids = ((keys >> 1) // ((1 << 63) // shards + 1)).astype(np.int64)
        yield from _pack_by_shard(
            row["block"][0], shard_ids, keys=keys, counts=counts
        ).to_batches()


def _assign_word_ids(requests: pa.Table, shards: int) -> pa.Table:
    """Assign globally unique `ids` to a shard's vocabulary. The first row holds its size in `known`."""
    keys, sizes = _unpack_byte_planes(requests["keys"], np.uint64)
    counts, _ = _unpack_byte_planes(requests["counts"], np.int32)
    _, key_indices = np.unique(keys, return_inverse=True)
    frequencies = np.bincount(key_indices, counts)
    in_vocab = frequencies >= MIN_WORD_COUNT
    ids = np.where(
        in_vocab,
        _FIRST_WORD + _ranks(frequencies) * shards + requests["shard"][0].as_py(),
        _UNKNOWN,
    )
    packed = pa.array(
        map(_pack_byte_planes, np.split(ids[key_indices], sizes.cumsum()[:-1])),
        pa.binary(),
    )
    vocab_size = pa.array([int(in_vocab.sum())] + [0] * (len(requests) - 1))
    return (
        requests.select(["block", "shard", "counts"])
        .append_column("ids", packed)
        .append_column("known", vocab_size)
    )


def _map_tokens_to_global_ids(responses: pa.Table) -> np.ndarray:
    """Return a lookup array that maps the block-local token ids from `_encode` to global ids."""
    if not len(responses):
        return np.array([_BOUNDARY], np.int64)
    responses = responses.sort_by("shard")
    ids, _ = _unpack_byte_planes(responses["ids"], np.int64)
    counts, _ = _unpack_byte_planes(responses["counts"], np.int32)
    return np.append(_BOUNDARY, ids[np.argsort(-counts, kind="stable")])


def _extend_ngram_keys(
    contexts: np.ndarray, ids: np.ndarray, length: int, id_bits: int
) -> np.ndarray:
    """Build keys for n-grams of `length` ids by bit-packing, falling back to a negative hash if they do not fit."""
    if length * id_bits < 64:
        return contexts << id_bits | ids
    return (
        mix64(mix64(contexts.view(np.uint64)) + ids.view(np.uint64))
        | np.uint64(1 << 63)
    ).view(np.int64)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort`. If the indices fit in the keys' spare bits, use a much faster plain sort."""
    index_bits = len(keys).bit_length()
    if keys.min() < 0 or int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


class _NgramBlock:
    """N-gram index for one block, built from its document rows, vocabulary `ids` rows and target `doc_id` rows.

    `keys` holds the distinct n-grams, sorted by `shards`. For each order and token, `places` holds the index in
    `keys` of the n-gram ending at that token, and `own_counts` holds its count within the token's document.
    """

    def __init__(self, rows: pa.Table, order: int, shards: int, id_bits: int):
        documents = rows.filter(rows["tokens"].is_valid())
        metadata = rows.filter(rows["tokens"].is_null())
        word_ids = metadata.filter(metadata["ids"].is_valid())
        target_docs = metadata.filter(metadata["ids"].is_null())
        tokens, self.sizes = _unpack_byte_planes(documents["tokens"], np.int32)
        ids = _map_tokens_to_global_ids(word_ids)[tokens]
        self.doc_ids, self.starts = (
            documents["doc_id"],
            self.sizes.cumsum() - self.sizes,
        )
        self.in_target = np.repeat(
            pc.is_in(self.doc_ids, target_docs["doc_id"]).to_numpy(), self.sizes
        )
        boundary = np.array([_BOUNDARY], np.int64)
        ngrams, padding = [ids], boundary
        for length in range(2, order + 1):
            ngrams.append(
                _extend_ngram_keys(
                    self.shifted(ngrams[-1], padding), ids, length, id_bits
                )
            )
            padding = _extend_ngram_keys(padding, boundary, length, id_bits)
        self._by_key = _stable_argsort(np.concatenate(ngrams))
        sorted_keys = np.concatenate(ngrams)[self._by_key]
        self._opens_key = np.diff(sorted_keys, prepend=0) != 0
        keys = sorted_keys[self._opens_key]
        shard_ids = (mix64(keys.view(np.uint64)) % shards).astype(np.int64)
        shard_order = _stable_argsort(shard_ids)
        self.keys = keys[shard_order]
        self.shards = shard_ids[shard_order]
        self.places = self._per_token(_stable_argsort(shard_order), self._opens_key)

    def _per_token(self, values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
        """Expand one value per run of sorted n-grams into an array indexed by order and token."""
        expanded = np.empty(len(is_run_start), np.int32)
        expanded[self._by_key] = values[is_run_start.cumsum() - 1]
        return expanded.reshape(-1, len(self.in_target))

    @cached_property
    def own_counts(self) -> np.ndarray:
        doc_offsets = np.tile(
            np.repeat(self.starts.astype(np.int32), self.sizes), len(self.places)
        )[self._by_key]
        is_run_start = self._opens_key | (np.diff(doc_offsets, prepend=0) != 0)
        return self._per_token(
            np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)),
            is_run_start,
        )

    def shifted(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each document."""
        lagged = np.roll(values, 1)
        lagged[self.starts] = fill_value
        return lagged


def _build_ngram_requests(
    rows: pa.Table, order: int, shards: int, id_bits: int
) -> pa.Table:
    block = _NgramBlock(rows, order, shards, id_bits)
    key_indices = [block.places[:, block.in_target].ravel(), block.places.ravel()]
    counts = np.column_stack(
        [np.bincount(idx, minlength=len(block.keys)) for idx in key_indices]
    ).astype(np.int32)
    return _pack_by_shard(
        rows["block"][0], block.shards, keys=block.keys, counts=counts
    )


def _aggregate_ngram_counts(requests: pa.Table) -> pa.Table:
    keys, sizes = _unpack_byte_planes(requests["keys"], np.int64)
    counts, _ = _unpack_byte_planes(requests["counts"], (np.int32, 2))
    key_indices = pc.dictionary_encode(keys).indices.to_numpy()
    totals = np.column_stack(
        [np.bincount(key_indices, column) for column in counts.T]
    ).astype(np.int64)[key_indices]
    packed = list(map(_pack_byte_planes, np.split(totals, sizes.cumsum()[:-1])))
    return requests.select(["block", "shard"]).append_column(
        "totals", pa.array(packed, pa.binary())
    )


def _compute_losses(
    rows: pa.Table,
    responses: pa.Table,
    order: int,
    shards: int,
    id_bits: int,
    models: list[dict],
    vocab_size: int,
) -> pa.Table:
    block = _NgramBlock(rows, order, shards, id_bits)
    totals, _ = _unpack_byte_planes(responses.sort_by("shard")["totals"], (np.int64, 2))
    losses = []
    for model, counts, is_member in zip(
        models, totals.T, (block.in_target, np.ones_like(block.in_target))
    ):
        probability = 1 / vocab_size
        context_counts = model["tokens"] - is_member * np.repeat(
            block.sizes, block.sizes
        )
        for key_indices, in_doc_counts in zip(block.places, block.own_counts):
            ngram_counts = counts[key_indices] - is_member * in_doc_counts
            probability = (ngram_counts + model["smoothing"] * probability) / (
                context_counts + model["smoothing"]
            )
            context_counts = block.shifted(
                ngram_counts, model["documents"] - is_member[block.starts]
            )
        losses.append(
            np.add.reduceat(-np.log2(probability), block.starts) / block.sizes
        )
    return pa.table([block.doc_ids, block.sizes, *losses], _SCORES_SCHEMA)


def _vocabulary(encoded: DataFrame, shards: int) -> tuple[DataFrame, dict]:
    """Materialise each block's word ids, with the total (`words`) and max shard (`most_in_a_shard`) vocabulary size."""
    block_vocabs = encoded.where(F.col("keys").isNotNull()).select(
        "block", "keys", "counts"
    )
    requests = block_vocabs.mapInArrow(
        lambda batches: _build_vocab_requests(batches, shards), _REQUESTS_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        lambda rows: _assign_word_ids(rows, shards),
        "block long, shard long, counts binary, ids binary, known long",
    )
    return materialize_with_metrics(
        responses,
        words=F.zeroifnull(F.sum("known")),
        most_in_a_shard=F.zeroifnull(F.max("known")),
    )


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    order: int = ORDER,
    smoothing: float = SMOOTHING,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Score each row, returning only `doc_id`, `n_tokens`, `target_loss`, `background_loss` and `score`.

    The target corpus is the documents whose `doc_id` is in `target_ids`; the background is all documents.
    Losses are in bits per token. `score` is `target_loss - background_loss`, so lower is closer to the target.

    Tokens are the words of the full text plus an end token, so a null or empty text has one token. Words that
    occur fewer than `MIN_WORD_COUNT` times in the corpus map to a single unknown token. Both models interpolate
    n-gram orders up to `order` (at most 3) with a Dirichlet prior; the background prior is scaled by the ratio
    of background to target tokens. Scoring is leave-one-out: a row's own counts are excluded, so being in the
    target gives it no advantage. Duplicate rows are all counted, a null id is never in the target, and an
    empty target gives a uniform distribution over the vocabulary.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be 1 to {MAX_ORDER}")
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    encoded = texts.mapInArrow(
        lambda batches: _encode(batches, block_tokens),
        from_arrow_schema(_ENCODED_SCHEMA),
    )
    size_metrics = {
        "documents": F.count("*"),
        "tokens": F.zeroifnull(F.sum("n_tokens")),
    }
    encoded, background_metrics = materialize_with_metrics(encoded, **size_metrics)
    in_target = encoded.select("block", "doc_id", "n_tokens").join(
        target_ids.select("doc_id"), "doc_id", "semi"
    )
    target_docs, target_metrics = materialize_with_metrics(in_target, **size_metrics)
    scale = (
        background_metrics["tokens"] / target_metrics["tokens"]
        if target_metrics["tokens"]
        else 1
    )
    models = [
        target_metrics | {"smoothing": smoothing},
        background_metrics | {"smoothing": smoothing * scale},
    ]
    shards = max(math.ceil(background_metrics["tokens"] / shard_tokens), 1)
    word_ids, vocab_metrics = _vocabulary(encoded, shards)
    id_bits = (_FIRST_WORD + vocab_metrics["most_in_a_shard"] * shards).bit_length()
    blocks = (
        encoded.select("block", "doc_id", "tokens")
        .unionByName(target_docs.drop("n_tokens"), allowMissingColumns=True)
        .unionByName(word_ids.drop("known"), allowMissingColumns=True)
        .groupBy("block")
    )
    requests = blocks.applyInArrow(
        lambda rows: _build_ngram_requests(rows, order, shards, id_bits),
        _REQUESTS_SCHEMA,
    )
    responses = requests.groupBy("shard").applyInArrow(
        _aggregate_ngram_counts, "block long, shard long, totals binary"
    )
    vocab_size = vocab_metrics["words"] + len({_BOUNDARY, _UNKNOWN})
    losses = blocks.cogroup(responses.groupBy("block")).applyInArrow(
        lambda rows, totals: _compute_losses(
            rows, totals, order, shards, id_bits, models, vocab_size
        ),
        from_arrow_schema(_SCORES_SCHEMA),
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))
