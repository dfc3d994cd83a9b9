"""Corpus queries. Each takes `(spark, data_dir)` and runs an operator on its full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.llm import multiset_hash, quality, tables, warc
from cellmeter.llm.bpe import Tokenizer, read_ranks
from cellmeter.llm.cross_entropy import cross_entropy_difference
from cellmeter.llm.decontamination import with_contamination
from cellmeter.llm.passages import remove_repeated_passages
from cellmeter.llm.pii.candidates import BASE_KINDS, KINDS
from cellmeter.llm.pii.model import fit_default_model
from cellmeter.llm.pii.redaction import with_pii_spans
from cellmeter.llm.simhash import near_duplicate_groups
from cellmeter.llm.url_filter import Rule, mentions_spam, with_verdicts

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
FOLDS = 5


def _filter_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span.kind == kind)


def _format_spans(spans: Column) -> Column:
    by_kind = F.concat(*[_filter_by_kind(spans, kind) for kind in KINDS])
    return F.array_join(
        F.transform(
            by_kind, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document.

    `spans` lists every span as `kind:start:end`, ordered by kind and start. The counts and the digest (of a
    list in the same format) cover only base spans, which the strict patterns match without the model.
    """
    annotated = with_pii_spans(
        tables.read_documents(spark, data_dir), fit_default_model(spark)
    )
    base_spans = F.filter("pii_spans", lambda span: span.base)
    return annotated.select(
        "doc_id",
        *[
            F.size(_filter_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("pii_spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash `fingerprint` and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(tables.read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded bytes."""
    round_trips = tables.read_documents(spark, data_dir).withColumn(
        "trip", Tokenizer(spark, read_ranks()).round_trip()
    )
    return round_trips.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2("trip.packed", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages from `text` that also appear in an earlier document, and report what was removed."""
    return remove_repeated_passages(
        tables.read_documents(spark, data_dir).select("doc_id", "text")
    )


def paragraph_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent `fingerprint` of each document's paragraphs."""
    return tables.read_documents(spark, data_dir).select(
        "doc_id", multiset_hash.fingerprint().alias("fingerprint")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its host's rate of pages with spam keywords."""
    verdicts = with_verdicts(
        tables.read_pages(spark, data_dir), mentions_spam(), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "lower_bound"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read each record's metadata back by offset."""
    raw_dir, seekable_dir = (
        storage.scratch_path(spark, name) for name in ("whole-files", "seekable")
    )
    warc.write_archives(tables.read_pages(spark, data_dir), raw_dir)
    if (
        corrupt_archive := warc.normalise(spark, raw_dir, seekable_dir)
        .filter("damage IS NOT NULL")
        .first()
    ):
        raise OSError(
            f"{corrupt_archive.source} was written but is damaged: {corrupt_archive.damage}"
        )
    records = warc.read_records(
        warc.read_index(spark, seekable_dir), with_payload=False
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def is_held_out() -> Column:
    """Return true for documents in the fold excluded from training. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score` and `predicted`, which is 1 if it passes the quality filter."""
    documents = tables.read_documents(spark, data_dir)
    model = quality.fit_quality_model(
        documents, tables.read_labels(spark, data_dir).filter(~is_held_out())
    )
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return model.with_scores(documents).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, with a digest of the matched item ids."""
    annotated = with_contamination(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, in bits per token.

    Lower scores mean greater similarity to the documents labelled high quality.
    """
    positive_labels = tables.read_labels(spark, data_dir).filter("quality = 1")
    return cross_entropy_difference(
        tables.read_documents(spark, data_dir), positive_labels
    )
