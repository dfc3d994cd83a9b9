"""Deduplicate long passages across documents, keeping each in the first document that contains it.

Paragraphs are bucketed by MinHash LSH, or by prefix filtering if they are short. Candidates are verified by
exact Jaccard similarity, and each connected component is kept in one document. Paragraph keys cannot detect
a passage embedded in a longer paragraph, so verbatim runs are also matched, using position-independent
winnowing anchors.

The corpus is first reduced to these blocking keys, and exact duplicates are handled separately.
Only texts that share a key are read again, and only their candidate runs and paragraphs are processed further.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.columns import row_key, text_bytes, with_lookup
from cellmeter.llm.minhash import BLOCK_WORDS, Banding, find_verified_links
from cellmeter.llm.passage_text import (
    DEDUPLICATED_TEXT_SCHEMA,
    CANDIDATE_PARTS_SCHEMA,
    SignatureGenerator,
    cut,
)
from cellmeter.llm.tasks import apply_batched_udf
from cellmeter.operators.graph import connected_components
from cellmeter.operators.groups import with_group_aggregates
from cellmeter.storage import materialize

MIN_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
_END_OF_TEXT = 2**31 - 1


def _mark_duplicate_spans(spans: DataFrame, start: Column, end: Column) -> DataFrame:
    """Encode spans that occur in multiple documents (`first_id < last_id`) as bit-packed marks for `cut`."""
    removal_flag = (F.col("key.id") > F.col("first_id")).cast("long")
    mark = F.shiftleft(start.cast("long"), 32) + end.cast("long") * 2 + removal_flag
    return spans.filter("first_id < last_id").select("key", mark.alias("mark"))


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return rows whose full text is duplicated, with each group's canonical row number in `original`."""
    groups = with_group_aggregates(
        signatures.drop("keys"),
        ["digest"],
        "row_no",
        original=F.min(F.struct("key.id", "row_no")).row_no,
        first_id=F.min("key.id"),
        last_id=F.max("key.id"),
        size=F.count("*"),
    )
    return groups.filter("size > 1")


def _keep_adjacent_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep sorted rows whose value matches an adjacent row's. Batch boundary rows are also kept, which is harmless."""
    for batch in batches:
        values = batch["value"].to_numpy()
        equal = np.concatenate([[True], values[1:] == values[:-1], [True]])
        yield batch.filter(equal[1:] | equal[:-1])


def _find_shared_keys(originals: DataFrame) -> DataFrame:
    """Collect each text's duplicated keys. Range partitioning by key and row splits hot keys to avoid skew."""
    entries = originals.select("row_no", F.explode("keys").alias("value"))
    sorted_entries = entries.repartitionByRange("value", "row_no").sortWithinPartitions(
        "value"
    )
    duplicates = sorted_entries.mapInArrow(_keep_adjacent_duplicates, entries.schema)
    return duplicates.groupBy("row_no").agg(
        F.collect_list("value").alias("shared_keys")
    )


def _mark_repeated_runs(candidates: DataFrame, min_words: int) -> DataFrame:
    runs = candidates.select(
        "key", F.inline(F.arrays_zip("runs", "starts")).alias("run", "start")
    )
    grouped = with_group_aggregates(
        runs, ["run"], "key", first_id=F.min("key.id"), last_id=F.max("key.id")
    )
    return _mark_duplicate_spans(grouped, F.col("start"), F.col("start") + min_words)


def _mark_similar_paragraphs(
    candidates: DataFrame, shingle_words: int, similarity: float, block_words: int
) -> DataFrame:
    occurrences = candidates.select("key", F.inline("paragraphs"))
    invariant_columns = [
        F.any_value(name).alias(name) for name in ("words", "n_words", "buckets")
    ]
    paragraphs = materialize(
        occurrences.groupBy("node").agg(F.count("*").alias("uses"), *invariant_columns)
    )
    components = connected_components(
        find_verified_links(paragraphs, shingle_words, similarity, block_words)
    )
    clustered = materialize(
        occurrences.join(components, "node", "left").select(
            "key", "start", "n_words", F.coalesce("component", "node").alias("cluster")
        )
    )
    grouped = with_group_aggregates(
        clustered, ["cluster"], "key", first_id=F.min("key.id"), last_id=F.max("key.id")
    )
    return _mark_duplicate_spans(
        grouped, F.col("start"), F.col("start") + F.col("n_words")
    )


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Remove duplicate passages from `text`, and add `repeated_words`, `removed_words` and `removed_spans`.

    Text is split on ASCII whitespace with A-Z lowercased, and each line is a paragraph. Duplicates can be:

    * a paragraph of any length whose connected component spans multiple documents. Paragraphs are linked if equal
      or if their shingles reach the Jaccard `similarity`; a link at that threshold is found with probability `recall`;
    * a group of adjacent lines shorter than `min_words`, treated as an additional paragraph if they total at least
      `min_words` and each line's fraction of the words is below `similarity`;
    * a run of `min_words` words, at any offset, that also occurs in another document.

    Adjacent or overlapping duplicates are merged, and merged spans of at least `min_words` count as passages.
    Each is kept in the document with the lowest id and removed from all others. `repeated_words` counts both cases,
    and `removed_spans` holds end-exclusive word offsets. Rows that share an id count as one document, so duplicate
    rows do not cause removals from each other. Rows with a null id also count as one document and sort last. Null,
    empty and short texts are unchanged. Other columns pass through unless their name matches an output column.
    """
    if not 0 < shingle_words <= min_words:
        raise ValueError("a shingle must have from 1 to min_words words")
    generator = SignatureGenerator(
        min_words, shingle_words, similarity, Banding.tuned(similarity, recall)
    )
    signatures = materialize(
        documents.select(
            row_key().alias("key"),
            F.monotonically_increasing_id().alias("row_no"),
            F.unhex(F.sha2(text_bytes(), 256)).alias("digest"),
            apply_batched_udf(generator.keys, "array<long>", text_bytes()).alias(
                "keys"
            ),
        )
    ).filter(F.size("keys") > 0)
    exact_duplicates = materialize(_find_exact_duplicates(signatures))
    originals = signatures.join(
        exact_duplicates.filter("row_no != original"), "row_no", "anti"
    )
    shared_keys = materialize(
        _find_shared_keys(originals).join(signatures.select("row_no", "key"), "row_no")
    )

    texts = documents.select(
        row_key().alias("key"), text_bytes().alias("text")
    ).dropDuplicates(["key"])
    parts = apply_batched_udf(
        generator.suspect_parts,
        CANDIDATE_PARTS_SCHEMA,
        F.col("text"),
        F.col("shared_keys"),
    )
    candidates = materialize(
        texts.join(shared_keys, "key")
        .select("key", parts.alias("parts"))
        .select("key", "parts.*")
    )

    marks = (
        _mark_duplicate_spans(exact_duplicates, F.lit(0), F.lit(_END_OF_TEXT))
        .distinct()
        .union(
            _mark_similar_paragraphs(candidates, shingle_words, similarity, block_words)
        )
        .union(_mark_repeated_runs(candidates, min_words))
    )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        marked_text = F.when(lookup_row.isNotNull(), text_bytes())
        result = apply_batched_udf(
            partial(cut, min_words=min_words),
            DEDUPLICATED_TEXT_SCHEMA,
            marked_text,
            lookup_row.marks,
        )
        metrics = {
            name: result[name]
            for name in ("repeated_words", "removed_words", "removed_spans")
        }
        return {"text": F.coalesce(result.text.cast("string"), "text"), **metrics}

    marks_by_key = materialize(
        marks.groupBy("key").agg(F.collect_list("mark").alias("marks"))
    )
    return with_lookup(documents, row_key(), marks_by_key, build_output_columns)
