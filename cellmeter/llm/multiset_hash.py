"""Incremental multiset hashing of documents, based on Bellare and Micciancio's LtHash (1997).

Each paragraph (non-empty line) is hashed to a wide vector, and a fingerprint is the hex-encoded sum of
these vectors modulo 2 ** 16. Texts with the same multiset of paragraphs have the same fingerprint
regardless of order, and an update only needs to hash the paragraphs that changed.

The leading lanes are uniformly distributed and determine equality. The rest hold 1 or -1 per paragraph,
so their dot product estimates how many paragraphs two texts share. The vector width protects against
accidental collisions, not adversarial ones.

All functions operate row by row, without a shuffle. Null texts and fingerprints are treated as the empty
text, whose fingerprint is all zeros.
"""

import hashlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmeter.llm.columns import text_bytes
from cellmeter.llm.tasks import apply_batched_udf

UNIFORM_LANES = 64
SIGN_LANES = 192
_LANE_DTYPE = np.dtype("<i2")
_PARAGRAPH_BATCH_SIZE = 4096


def _vector_sum(text: bytes) -> np.ndarray:
    paragraphs = [paragraph for paragraph in text.split(b"\n") if paragraph]
    uniform_bytes = UNIFORM_LANES * _LANE_DTYPE.itemsize
    total = np.zeros(UNIFORM_LANES + SIGN_LANES, _LANE_DTYPE)
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch = paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
        digests = b"".join(
            [
                hashlib.shake_128(paragraph).digest(uniform_bytes + SIGN_LANES // 8)
                for paragraph in batch
            ]
        )
        rows = np.frombuffer(digests, np.uint8).reshape(len(batch), -1)
        total[:UNIFORM_LANES] += (
            rows[:, :uniform_bytes].view(_LANE_DTYPE).sum(axis=0, dtype=_LANE_DTYPE)
        )
        total[UNIFORM_LANES:] += 2 * np.unpackbits(rows[:, uniform_bytes:], axis=1).sum(
            axis=0, dtype=_LANE_DTYPE
        ) - len(batch)
    return total


def _decode_lanes(digits: str | None) -> np.ndarray:
    return (
        _vector_sum(b"")
        if digits is None
        else np.frombuffer(bytes.fromhex(digits), _LANE_DTYPE)
    )


def _compute_fingerprint(text: bytes) -> str:
    return _vector_sum(text).tobytes().hex()


def _update_fingerprint(digits: str | None, removed: bytes, inserted: bytes) -> str:
    return (
        (_decode_lanes(digits) - _vector_sum(removed) + _vector_sum(inserted))
        .tobytes()
        .hex()
    )


def _estimate_similarity(first: str | None, second: str | None) -> float:
    left, right = (
        _decode_lanes(digits)[UNIFORM_LANES:].astype(float)
        for digits in (first, second)
    )
    intersection = left @ right
    union = left @ left + right @ right - intersection
    return max(intersection / union, 0.0) if union else 1.0


def fingerprint(text: str = "text") -> Column:
    """Compute the fingerprint of the full text."""
    return apply_batched_udf(_compute_fingerprint, "string", text_bytes(text))


def update_fingerprint(fingerprint: str, removed: str, inserted: str) -> Column:
    """Update a fingerprint by subtracting the paragraphs in column `removed` and adding those in `inserted`."""
    return apply_batched_udf(
        _update_fingerprint,
        "string",
        F.col(fingerprint),
        text_bytes(removed),
        text_bytes(inserted),
    )


def estimate_similarity(first: str, second: str) -> Column:
    """Estimate the fraction of paragraphs two texts share, using only their fingerprints.

    The result is the Tanimoto coefficient (0 to 1), which equals Jaccard similarity unless paragraphs repeat.
    Its standard error is about 0.04. Identical fingerprints score exactly 1, including those of empty texts.
    """
    return apply_batched_udf(
        _estimate_similarity, "double", F.col(first), F.col(second)
    )
