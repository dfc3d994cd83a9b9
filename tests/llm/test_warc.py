import gzip
import json

import duckdb
import pytest

from cellmeter.llm import queries, sql, tables, warc
from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    assert_same_table,
    read_file_contents,
    write_files,
)


def make_warc_record(url: str, block: bytes, record_type: str = "resource") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n {url}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [
    make_warc_record("urn:info", b"software: test", "warcinfo"),
    make_warc_record(
        "urn:nested", make_warc_record("urn:inner", b"looks like a record")
    ),
    make_warc_record("urn:empty", b""),
    make_warc_record("urn:large", bytes(range(256)) * 12_000),
]


def test_query_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/pages.parquet").create_view("pages")
        assert_same_table(
            queries.archived_pages(spark, corpus), connection.sql(sql.ARCHIVED_PAGES)
        )


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    uncompressed = b"".join(RECORDS)
    files = {
        "a/crawl 100%.warc.gz": gzip.compress(uncompressed),
        "b/crawl 100%.warc.gz": gzip.compress(uncompressed[:150])
        + gzip.compress(uncompressed[150:]),
        "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    }
    source = write_files(tmp_path / "in", files)
    source_before = read_file_contents(source)
    report = warc.normalise(spark, source, str(tmp_path / "out")).collect()
    assert [(row.records, row.damage) for row in report] == [(4, None)] * 3
    for row in report:
        compressed = (tmp_path / "out" / row.archive).read_bytes()
        index_entries = [
            json.loads(line)
            for line in (tmp_path / "out" / f"{row.archive}.idx")
            .read_text()
            .splitlines()
        ]
        assert [
            gzip.decompress(compressed[entry["offset"] :][: entry["length"]])
            for entry in index_entries
        ] == RECORDS
        assert gzip.decompress(compressed) == uncompressed
    info_index_df = warc.read_index(spark, str(tmp_path / "out")).filter(
        "url = 'urn:info'"
    )
    assert_same_rows(
        warc.read_records(info_index_df).select("record_type", "payload"),
        [("warcinfo", b"software: test")] * 3,
    )
    assert read_file_contents(source) == source_before


def test_reports_corrupt_archives_without_leaving_partial_output(spark, tmp_path):
    # These archives are corrupted on purpose.
    valid_archive = gzip.compress(b"".join(RECORDS))
    corrupt_files = {
        "cut.warc.gz": valid_archive[:-20],
        "checksum.warc.gz": valid_archive[:-8] + bytes(4) + valid_archive[-4:],
        "plain.warc.gz": RECORDS[0],
        "short.warc.gz": gzip.compress(RECORDS[0] + RECORDS[1][:-9]),
        "length.warc.gz": gzip.compress(
            RECORDS[0].replace(b"Length: 14", b"Length: -1")
        ),
        "head.warc.gz": gzip.compress(RECORDS[0][:30]),
        "other.warc.gz": gzip.compress(b"not a web archive"),
    }
    source = write_files(
        tmp_path / "in", corrupt_files | {"good.warc.gz": valid_archive}
    )
    report = warc.normalise(spark, source, str(tmp_path / "out")).collect()
    assert {row.source.rpartition("/")[2] for row in report if row.damage} == set(
        corrupt_files
    )
    (archive,) = [row.archive for row in report if row.archive]
    assert {path.name for path in (tmp_path / "out").glob("[!.]*")} == {
        archive,
        f"{archive}.idx",
        "_report",
        "_SUCCESS",
    }
    with pytest.raises(FileExistsError):
        warc.normalise(spark, source, str(tmp_path / "out"))


def test_pages_round_trip_with_revisit_size_threshold(spark, many_tasks, tmp_path):
    long_text = generate_text("page", 300_000)
    cases = [
        (5, "http://b/", long_text, "revisit", 2),
        (2, "http://a/é \r\nWARC-Type: forged", long_text, "response", None),
        (None, None, long_text, "revisit", 2),
        (3, "http://c/", "tiny", "response", None),
        (4, "http://c/", "tiny", "response", None),
        (6, "http://d/", "éé.", "response", None),
        (6, "http://d/", "éé.", "response", None),
        (7, "http://d/", "éé.", "revisit", 6),
        (7, "http://d/", "éé.", "revisit", 6),
        (8, "", None, "response", None),
    ]
    warc.write_archives(
        with_conflicting_columns(create_df(spark, cases, tables.PAGES_SCHEMA)),
        str(tmp_path / "whole"),
        revisit_bytes=5,
    )
    warc.normalise(spark, str(tmp_path / "whole"), str(tmp_path / "out"))
    records_df = warc.read_records(warc.read_index(spark, str(tmp_path / "out")))
    expected = [
        (
            page_id,
            record_type,
            refers_to,
            len((html or "").encode()),
            (html or "").encode() if record_type == "response" else None,
        )
        for page_id, _, html, record_type, refers_to in cases
    ]
    assert_same_rows(
        records_df.select(
            "page_id", "record_type", "refers_to", "payload_bytes", "payload"
        ),
        expected,
    )
