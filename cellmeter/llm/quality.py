"""Score document quality with a factorisation machine over word, structural and metadata features."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.columns import text_bytes
from cellmeter.llm.factorisation import FactorisationMachine, SparseRow
from cellmeter.llm.tasks import apply_batched_udf, broadcast, hash_words, split_words

# Number of feature-hashing buckets for words. This fixes the model size at about 9 MB.
HASH_BUCKETS = 1 << 18
MAX_EXAMPLES = 10_000
THRESHOLD = 0.3
# SQL expressions for categorical features. The defaults use only the text: its size bucket and whether it is ASCII.
METADATA = (
    "floor(log2(octet_length(ifnull(text, '')) + 1))",
    "octet_length(text) <=> length(text)",
)

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:?",
    "!",
    "|",
    "#$%&*+<=>@^_~{}\\",
)
_CLASS_OF_BYTE = np.array(
    [[chr(byte) in members for byte in range(256)] for members in _BYTE_CLASSES], float
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')


def _extract_structural_features(
    text: bytes, hashes: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Compute structural text statistics at roughly unit scale. The first feature is the constant bias term."""
    num_words = max(len(hashes), 1)
    lines = text.splitlines() or [b""]
    byte_class_ratios = (
        _CLASS_OF_BYTE
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    return [
        1.0,
        *np.sqrt(byte_class_ratios) * 2,
        math.log(num_words) / 8,
        4 / (num_words + 3),
        math.log1p(len(text) / num_words) / 2,
        math.log1p(num_words / len(lines)) / 4,
        len(counts) / num_words,
        counts.max(initial=0) / num_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / num_words,
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    ]


_NUM_STRUCTURAL_FEATURES = len(
    _extract_structural_features(b"", np.zeros(0), np.zeros(0))
)
_METADATA_BUCKETS = 1 << 12
_NUM_FEATURES = HASH_BUCKETS + _METADATA_BUCKETS + _NUM_STRUCTURAL_FEATURES


def _extract_features(text: bytes, metadata: list[int]) -> SparseRow:
    """Build a sparse vector of L2-normalised hashed word features, then metadata, then structural features."""
    hashes = hash_words(split_words(text))
    buckets, counts = np.unique(
        (hashes % HASH_BUCKETS).astype(np.int32), return_counts=True
    )
    extra_indices = [
        *(HASH_BUCKETS + bucket for bucket in metadata),
        *range(_NUM_FEATURES - _NUM_STRUCTURAL_FEATURES, _NUM_FEATURES),
    ]
    values = [
        np.sqrt(counts / max(len(hashes), 1)),
        [0.5] * len(metadata),
        _extract_structural_features(text, hashes, counts),
    ]
    return np.concatenate([buckets, extra_indices], dtype=np.int32), np.concatenate(
        values, dtype=np.float32
    )


def _serialise_features(text: bytes, metadata: list[int]) -> list[bytes]:
    return [array.tobytes() for array in _extract_features(text, metadata)]


def _input_columns(metadata: Sequence[str]) -> tuple[Column, Column]:
    buckets = [
        F.pmod(F.hash(F.lit(expr), F.expr(expr)), F.lit(_METADATA_BUCKETS))
        for expr in metadata
    ]
    return text_bytes(), F.array_distinct(F.array(*buckets).cast("array<int>"))


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the `metadata` expressions used to train it."""

    machine: FactorisationMachine
    metadata: Sequence[str]

    def _score(self, documents: DataFrame) -> Column:
        broadcast_model = broadcast(documents.sparkSession, self.machine)
        return apply_batched_udf(
            lambda *row: broadcast_model.value.probability(_extract_features(*row)),
            "double",
            *_input_columns(self.metadata),
        )

    def with_scores(self, documents: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability (0 to 1) that the full text is high quality.

        Rows are scored independently without a shuffle, so identical texts get the same score.
        Null text is scored as an empty string.
        """
        return documents.withColumn("score", self._score(documents))

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least `threshold`, leaving their columns unchanged."""
        return documents.filter(self._score(documents) >= threshold)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = METADATA,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model to `labels`, which has a `doc_id` and a binary `quality` (1 or 0) per row.

    Uses at most `max_examples` labelled documents, sampled by id hash, and collects only their
    features to the driver. Null ids, null labels and ids with conflicting labels are ignored.
    Duplicate ids count once. With no training examples, every text scores 0.5.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    text, buckets = _input_columns(metadata)
    inputs = documents.select(
        "doc_id", F.struct(text.alias("text"), buckets.alias("buckets")).alias("input")
    )
    examples = (
        inputs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("input").alias("input"))
    )
    serialised_features = apply_batched_udf(
        _serialise_features,
        "array<binary>",
        F.col("input.text"),
        F.col("input.buckets"),
    )
    sample = sorted(examples.select("doc_id", "label", serialised_features).collect())
    features = [
        (np.frombuffer(indices, np.int32), np.frombuffer(values, np.float32))
        for _, _, (indices, values) in sample
    ]
    return QualityModel(
        FactorisationMachine.fit(
            features, [row.label for row in sample], _NUM_FEATURES
        ),
        tuple(metadata),
    )
