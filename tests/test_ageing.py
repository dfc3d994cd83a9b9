"""Tests for the tiered archive using real directories. The corrupt files are synthetic test data."""

import gzip
import os
from datetime import datetime

import pytest

from cellmeter.errors import ReconciliationError, RejectedInputError
from cellmeter.plans.ageing import TieredArchive, day_from_path
from tests.support import (
    assert_same_rows,
    timestamp_at,
    read_file_contents,
    make_log_line,
    write_files,
)


@pytest.fixture
def ageing(spark, tmp_path):
    return TieredArchive(spark, f"{tmp_path}/archive")


@pytest.fixture
def store(tmp_path):
    def write_input_file(name: str, content: bytes | str, modified_at: datetime) -> str:
        source = write_files(tmp_path / "in", {name: content})
        os.utime(f"{source}/{name}", (modified_at.timestamp(),) * 2)
        return source

    return write_input_file


def test_backlog_ingestion_uses_modification_time_and_is_idempotent(
    ageing, store, tmp_path
):
    store("a/old", make_log_line("p", 1, 0), timestamp_at(days=1, microseconds=-1000))
    store("_temporary/hidden", make_log_line("p", 100, 0), timestamp_at())
    source = store(
        "a/new.gz",
        gzip.compress(make_log_line("p", 10, 0).encode()),
        timestamp_at(days=7),
    )
    source_before = read_file_contents(source)
    ageing.apply(f"{source}/*", before=timestamp_at(days=7))
    assert_same_rows(ageing.totals(), [("fast", "p", 1, 0, 1)])
    ageing.apply(f"{source}/*")
    assert_same_rows(
        ageing.totals(), [("dense", "p", 1, 0, 1), ("fast", "p", 10, 0, 10)]
    )
    archive_before = read_file_contents(tmp_path / "archive")
    ageing.apply(source)
    ageing.apply(f"{source}/a/old")
    assert (read_file_contents(source), read_file_contents(tmp_path / "archive")) == (
        source_before,
        archive_before,
    )


def test_decompresses_lz4_and_snappy_and_skips_ingested_files(
    spark, ageing, store, tmp_path
):
    for codec in ("lz4", "snappy"):
        spark.sql("SELECT :line", {"line": make_log_line(codec, 1, 2)}).write.text(
            f"{tmp_path}/{codec}", codec
        )
        compressed = next(tmp_path.glob(f"{codec}/part-*")).read_bytes()
        source = store(f"a.{codec}", compressed, timestamp_at())
    ageing.apply(source)
    store("a.snappy", compressed[:8] + b"\xff" * (len(compressed) - 8), timestamp_at())
    ageing.apply(store("b", make_log_line("later", 1, 2), timestamp_at(days=1)))
    assert_same_rows(
        ageing.totals(),
        [("fast", phone, 1, 2, 3) for phone in ("lz4", "snappy", "later")],
    )


def test_ingests_repaired_file_but_rejects_changes_after_ingestion(ageing, store):
    compressed = gzip.compress(make_log_line("p", 1, 2).encode())
    ageing.apply(store("a.gz", compressed[:-5], timestamp_at()))
    assert ageing.totals().isEmpty()
    ageing.apply(store("a.gz", compressed, timestamp_at(hours=1)))
    ageing.apply(store("a.gz", compressed, timestamp_at(hours=2)))
    with pytest.raises(ReconciliationError, match="a.gz has changed"):
        ageing.apply(store("a.gz", compressed * 2, timestamp_at(hours=3)))
    assert_same_rows(ageing.totals(), [("fast", "p", 1, 2, 3)])


def test_file_outside_dated_folders_fails_batch(ageing, store):
    store("2024-02-05/a", make_log_line("p", 1, 2), timestamp_at())
    with pytest.raises(RejectedInputError, match="stray belongs to no day"):
        ageing.apply(
            store("stray", make_log_line("p", 1, 2), timestamp_at()), day_from_path()
        )
