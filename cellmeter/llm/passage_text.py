"""Per-document steps of passage deduplication: generate signatures, extract candidates and remove duplicate spans."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
from xxhash import xxh3_64_digest

from cellmeter.llm.minhash import Banding, prefix_keys
from cellmeter.llm.tasks import odd_multipliers, hash_ngrams, hash_words, split_words

CANDIDATE_PARTS_SCHEMA = (
    "runs array<long>, starts array<int>, "
    "paragraphs array<struct<node: long, start: int, n_words: int, words: binary, buckets: array<long>>>"
)
DEDUPLICATED_TEXT_SCHEMA = "text binary, repeated_words long, removed_words long, removed_spans array<struct<start: int, end: int>>"

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while step := min(covered, window_size - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _paragraph_node_id(paragraph: bytes) -> int:
    return int.from_bytes(xxh3_64_digest(paragraph), "big", signed=True)


@dataclass(frozen=True)
class SignatureGenerator:
    """Generates blocking keys that are shared by texts with a passage in common.

    Paragraphs with many shingles emit LSH band keys, and those with few emit the smaller set of `prefix_keys`.
    Mid-sized paragraphs emit both, so two similar paragraphs always have a key type in common. A line shorter
    than a shingle emits its own hash. Each run of `min_words` words emits an anchor, the minimum hash of the
    shorter n-grams within it (winnowing: Schleimer et al., 2003), which it shares with most neighbouring runs.
    """

    min_words: int
    shingle_words: int
    similarity: float
    banding: Banding

    @cached_property
    def _weights(self) -> np.ndarray:
        return odd_multipliers(self.min_words)

    def _paragraphs(self, lines: list[list[bytes]]) -> Iterator[range]:
        """Yield word ranges for non-empty lines and for passages formed by merging adjacent short lines."""
        spans = [
            range(start, end)
            for start, end in pairwise(accumulate(map(len, lines), initial=0))
            if start < end
        ]
        yield from spans
        for is_short, group in groupby(spans, lambda span: len(span) < self.min_words):
            adjacent = list(group)
            merged = range(adjacent[0].start, adjacent[-1].stop)
            # A single short line must not match the merged passage, since duplicates below `min_words` are kept.
            if (
                is_short
                and len(merged) >= self.min_words
                and max(map(len, adjacent)) < self.similarity * len(merged)
            ):
                yield merged

    def _parts(
        self, text: bytes
    ) -> tuple[list[bytes], np.ndarray, np.ndarray, dict[range, list[int]]]:
        """Return the words, their hashes, the anchor of each run, and the keys of each paragraph."""
        lines = [split_words(line) for line in text.split(b"\n")]
        words = list(chain.from_iterable(lines))
        hashes = hash_words(words)
        if len(words) < self.min_words:
            return words, hashes, np.zeros(0, np.int64), {}
        anchor_words = max(self.min_words * 2 // 5, 1)
        anchors = _sliding_minima(
            hash_ngrams(hashes, self._weights[:anchor_words]),
            self.min_words - anchor_words + 1,
        )
        shingles = hash_ngrams(hashes, self._weights[: self.shingle_words])
        shingle_threshold = self.min_words - self.shingle_words + 1
        keys_by_span, lsh_shingles = {}, {}
        for span in self._paragraphs(lines):
            if len(span) < self.shingle_words:
                keys_by_span[span] = [
                    _paragraph_node_id(b" ".join(words[span.start : span.stop]))
                ]
                continue
            span_shingles = shingles[span.start : span.stop - self.shingle_words + 1]
            distinct = set(span_shingles.view(np.int64).tolist())
            keys_by_span[span] = (
                prefix_keys(distinct, self.similarity)
                if len(distinct) < shingle_threshold
                else []
            )
            if len(distinct) >= math.floor(self.similarity * shingle_threshold):
                lsh_shingles[span] = span_shingles
        for span, band_keys in zip(
            lsh_shingles, self.banding.keys(lsh_shingles.values()).tolist()
        ):
            keys_by_span[span] += band_keys
        return words, hashes, anchors.view(np.int64), keys_by_span

    def keys(self, text: bytes) -> np.ndarray:
        """Return all blocking keys for a text. Texts shorter than `min_words` have none."""
        _, _, anchors, keys_by_span = self._parts(text)
        paragraph_keys = np.fromiter(
            chain.from_iterable(keys_by_span.values()), np.int64
        )
        return np.concatenate(
            [anchors[:1], anchors[1:][anchors[1:] != anchors[:-1]], paragraph_keys]
        )

    def suspect_parts(self, text: bytes, shared_keys: list[int]) -> dict:
        """Return the candidate runs and paragraphs that have any of the `shared_keys`."""
        words, hashes, anchors, keys_by_span = self._parts(text)
        shared = set(shared_keys)
        starts = np.flatnonzero(
            list(map(shared.__contains__, anchors.tolist()))
        ).astype(np.int32)
        paragraphs = []
        for span, keys in keys_by_span.items():
            if buckets := shared.intersection(keys):
                paragraph = b" ".join(words[span.start : span.stop])
                paragraphs.append(
                    (
                        _paragraph_node_id(paragraph),
                        span.start,
                        len(span),
                        paragraph,
                        sorted(buckets),
                    )
                )
        return {
            "runs": hash_ngrams(hashes, self._weights).view(np.int64)[starts],
            "starts": starts,
            "paragraphs": paragraphs,
        }


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, n_words: int, min_words: int
) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans and return those at least `min_words` long."""
    start_counts, end_counts = (
        np.bincount(np.minimum(offsets, n_words), minlength=n_words + 1)
        for offsets in (starts, ends)
    )
    covered = (start_counts - end_counts).cumsum()[:n_words] > 0
    merged = (
        np.flatnonzero(np.diff(covered, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    return [(start, end) for start, end in merged if end - start >= min_words]


def cut(text: bytes | None, marks: list[int] | None, min_words: int) -> dict:
    """Remove spans of at least `min_words` consecutive words marked for removal.

    Each mark bit-packs a span's start, its end and a removal flag, which is 0 for the retained copy of a duplicate.
    """
    if marks is None:
        return {"repeated_words": 0, "removed_words": 0, "removed_spans": []}
    # Word n spans the bytes from offsets[2n] to offsets[2n + 1].
    offsets = np.flatnonzero(
        np.diff(
            _IS_WORD_BYTE.take(np.frombuffer(text, np.uint8)),
            prepend=False,
            append=False,
        )
    )
    n_words = len(offsets) // 2
    packed = np.array(marks)
    starts = packed >> 32
    ends = (packed & 0xFFFFFFFF) >> 1
    should_remove = packed & 1 == 1
    spans = _merge_spans(starts[should_remove], ends[should_remove], n_words, min_words)
    segments, cursor = [], 0
    for start, end in spans:
        if start > 0:
            segments.append(text[cursor : offsets[2 * start - 1]])
        if start > 0 and end < n_words:
            # Keep the whitespace from whichever side of the removed span has more newlines.
            separators = [
                text[offsets[2 * index - 1] : offsets[2 * index]]
                for index in (start, end)
            ]
            segments.append(
                max(separators, key=lambda separator: separator.count(b"\n"))
            )
        cursor = offsets[2 * end] if end < n_words else len(text)
    return {
        "text": b"".join([*segments, text[cursor:]]) if spans else None,
        "repeated_words": sum(
            end - start for start, end in _merge_spans(starts, ends, n_words, min_words)
        ),
        "removed_words": sum(end - start for start, end in spans),
        "removed_spans": spans,
    }
