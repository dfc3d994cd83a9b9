"""WARC I/O: write pages as WARC, make whole-file gzip archives seekable, and read records by index.

An archive compressed as a single gzip stream is not splittable. `normalise` decompresses it once and
rewrites each record as a separate gzip member, with a sidecar index of offsets. Spark can then filter
and partition the index like any table, and tasks fetch only the records they need.

Tasks stream their output and rename each file into place only when it is complete, so retries are idempotent.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cellmeter import storage
from cellmeter.functions.measures import sum_or_zero
from cellmeter.llm.columns import id_sort_key, text_bytes, text_or_empty, with_lookup
from cellmeter.llm.tasks import slice_batches
from cellmeter.llm.warc_format import (
    CHUNK_BYTES,
    MalformedRecord,
    parse_header_fields,
    serialize_header,
    compute_payload_digest,
    read_header,
    read_body,
    serialize_record,
    split_record,
)
from cellmeter.operators.groups import with_group_aggregates
from cellmeter.task_files import resolve_file_system, open_for_reading, writing_whole

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_FRAMING = zlib.MAX_WBITS | 16

_INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, url string"
)
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _capture_key() -> Column:
    return F.struct(
        id_sort_key("page_id").alias("id"),
        F.xxhash64(text_or_empty("url"), text_or_empty("html")).alias("hash"),
    )


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add `original`: the `page_id` and `url` of the first page with the same payload, or null for that first page.

    Pages are ordered by id ascending, nulls last. `original` is also null for payloads under `min_bytes` and
    for exact duplicates of the first row. Grouping uses digests instead of payloads, and hot keys are salted.
    """
    digests = pages.where(F.octet_length(text_or_empty("html")) >= min_bytes).select(
        _capture_key().alias("key"),
        "page_id",
        "url",
        F.unhex(F.sha2(text_bytes("html"), 256)).alias("digest"),
    )
    grouped = with_group_aggregates(
        storage.materialize(digests),
        ["digest"],
        "key",
        first=F.min(F.struct("key", "page_id", "url")),
    )
    revisits = (
        grouped.where("key != first.key")
        .select("key", "first.page_id", "first.url")
        .distinct()
    )
    return with_lookup(
        pages,
        _capture_key(),
        storage.materialize(revisits),
        lambda matched: {"original": matched},
    )


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialise_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = compute_payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_header = serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return serialize_record(fields, http_header if original else http_header + payload)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = resolve_file_system(folder)
    compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
    with writing_whole(
        fs, f"{root}/pages-{TaskContext.get().partitionId():06}{ARCHIVE_SUFFIX}"
    ) as stream:
        for batch in slice_batches(chain([first_batch], batches)):
            stream.write(
                compressor.compress(
                    b"".join(
                        _serialise_page_record(page, date) for page in batch.to_pylist()
                    )
                )
            )
            yield pa.record_batch({"records": [len(batch)]})
        stream.write(compressor.flush())


def write_archives(
    pages: DataFrame,
    out: str,
    revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    level: int = 1,
) -> int:
    """Write one WARC record per page to the new directory `out`, as one whole-file gzip archive per task.

    The payload is the UTF-8 encoded `html`, or empty if null. Duplicates identified by `with_originals` become
    revisit records with no payload. Identical rows each get a record. A null id is omitted from the header,
    a null URL becomes `about:blank`, and other columns are ignored. Returns the number of records written.
    """
    spark = pages.sparkSession
    captures = with_originals(
        pages.select("page_id", F.make_valid_utf8("url").alias("url"), "html"),
        revisit_bytes,
    )
    records = captures.select(
        "page_id", "url", "original", text_bytes("html").alias("payload")
    )
    with storage.publishing(spark, out) as staging_dir:
        storage.make_folder(spark, staging_dir)
        write_partition = partial(
            _write_partition,
            folder=storage.to_uri(spark, staging_dir),
            date=date,
            level=level,
        )
        _, metrics = storage.materialize_with_metrics(
            records.mapInArrow(write_partition, "records long"),
            records=sum_or_zero("records"),
        )
    return metrics["records"]


def _recompress_records(
    stream: BinaryIO, archive: BinaryIO, index: BinaryIO, level: int
) -> int:
    count = offset = 0
    while header := read_header(stream):
        fields, compressor = parse_header_fields(header), zlib.compressobj(
            level, wbits=_GZIP_FRAMING
        )
        length = sum(
            archive.write(compressor.compress(chunk))
            for chunk in chain([header], read_body(stream, fields))
        )
        length += archive.write(compressor.flush())
        index_fields = {
            "record_type": "warc-type",
            "record_id": "warc-record-id",
            "url": "warc-target-uri",
        }
        entry = {"offset": offset, "length": length} | {
            column: fields.get(field) for column, field in index_fields.items()
        }
        index.write(json.dumps(entry).encode() + b"\n")
        count, offset = count + 1, offset + length
    return count


def _normalise_file(source: str, folder: str, level: int) -> dict:
    stem = unquote(posixpath.basename(source)).removesuffix(".gz").removesuffix(".warc")
    archive_name = (
        f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:12]}{ARCHIVE_SUFFIX}"
    )
    fs, root = resolve_file_system(folder)
    try:
        with (
            open_for_reading(source) as compressed,
            writing_whole(fs, f"{root}/{archive_name}{INDEX_SUFFIX}") as index,
            writing_whole(fs, f"{root}/{archive_name}") as archive,
        ):
            record_count = _recompress_records(
                io.BufferedReader(gzip.open(compressed), CHUNK_BYTES),
                archive,
                index,
                level,
            )
    except (MalformedRecord, EOFError, zlib.error, gzip.BadGzipFile) as error:
        return {"source": source, "damage": str(error)}
    return {"source": source, "archive": archive_name, "records": record_count}


def _normalise_files(
    batches: Iterable[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_normalise_file(path, folder, level) for path in batch[0].to_pylist()],
            _REPORT_SCHEMA,
        )


def normalise(spark: SparkSession, source: str, out: str, level: int = 6) -> DataFrame:
    """Recompress the `.gz` archives under `source` into the new directory `out`, one gzip member per record.

    Record bytes and order are preserved regardless of input member boundaries. Each archive gets a JSON Lines
    sidecar index. Returns a report, also written to `out/_report`, with one row per `source` file: the new `archive`
    name and `records` count, or the error in `damage`. Corrupt files are skipped entirely; empty files are ignored.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.gz"
    )
    paths = reader.load(storage.list_visible_paths(spark, source)).select(
        "_metadata.file_path"
    )
    with storage.publishing(spark, out) as staging_dir:
        storage.make_folder(spark, staging_dir)
        normalise_partition = partial(
            _normalise_files, folder=storage.to_uri(spark, staging_dir), level=level
        )
        report = storage.materialize(
            paths.mapInArrow(normalise_partition, from_arrow_schema(_REPORT_SCHEMA))
        )
        storage.write_parquet(report.hint("rebalance"), f"{staging_dir}/_report")
    return report


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in `folder` as `archive`, `offset`, `length`, `record_type`, `record_id` and `url`."""
    entries = spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    path = F.col("_metadata.file_path")
    return entries.select(
        F.left(path, F.length(path) - len(INDEX_SUFFIX)).alias("archive"), "*"
    )


def _parse_member(member: bytes) -> dict:
    fields, http_fields, payload = split_record(zlib.decompress(member, _GZIP_FRAMING))
    metadata = {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": fields.get("warc-page-id"),
        "refers_to": fields.get("warc-refers-to-page-id"),
    }
    if metadata["record_type"] != "revisit":
        return metadata | {
            "payload_bytes": len(payload),
            "payload_digest": compute_payload_digest(payload),
            "payload": payload,
        }
    content_length = http_fields.get("content-length", "")
    return metadata | {
        "payload_bytes": int(content_length) if content_length.isdecimal() else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
    }


def _fetch_records(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for archive, entries in groupby(batch.to_pylist(), itemgetter("archive")):
            with open_for_reading(archive) as stream:
                records = [
                    _parse_member(stream.read_at(entry["length"], entry["offset"]))
                    for entry in entries
                ]
            yield pa.RecordBatch.from_pylist(records, schema)


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Fetch the records for the given `read_index` rows. Repartition `index` to split an archive across tasks.

    Returns `record_type`, `url`, `date`, `page_id`, `refers_to`, `payload_bytes`, `payload_digest` and `payload`.
    Revisit records have a null payload but the original's size and digest. A corrupt gzip member fails the read.
    """
    schema = (
        _RECORD_SCHEMA
        if with_payload
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    entries = index.select("archive", "offset", "length").sortWithinPartitions(
        "archive", "offset"
    )
    records = entries.mapInArrow(
        partial(_fetch_records, schema=schema), from_arrow_schema(schema)
    )
    return records.withColumns(
        {name: F.col(name).try_cast("long") for name in ("page_id", "refers_to")}
    )
