"""Tests that compare the landing area queries with an in-memory reference implementation."""

from collections import defaultdict

import pytest

from cellmeter.queries import files, phones, reports
from tests import brute_force
from tests.support import assert_same_rows, query_with_shared_views


@pytest.fixture(scope="session")
def unpacked(data_dir):
    return brute_force.read_decompressed_files(data_dir)


@pytest.fixture(scope="session")
def lines(data_dir):
    return brute_force.read_lines_with_offsets(data_dir)


def test_scan_lines(spark, data_dir, lines):
    assert_same_rows(
        files.scan_lines(spark, data_dir),
        [(line.file_id, line.unmarked) for line in lines],
    )


def test_scan_compressed(spark, data_dir, unpacked, lines):
    codecs = {file["file_id"]: file["codec"] for file in unpacked}
    expected = [(line.file_id, codecs[line.file_id], line.unmarked) for line in lines]
    assert_same_rows(files.scan_compressed(spark, data_dir), expected)


def test_scan_located_lines(spark, data_dir, lines):
    expected = [
        (line.file_id, line.file_name, line.offset, line.line_id, line.text)
        for line in lines
    ]
    assert_same_rows(files.scan_located_lines(spark, data_dir), expected)


def test_scan_small_files(spark, data_dir, lines):
    scanned = files.scan_small_files(spark, data_dir).collect()
    assert_same_rows(
        [row[1:] for row in scanned], [(line.file_id, line.unmarked) for line in lines]
    )
    assert (
        len({row.scan_task for row in scanned})
        <= spark.sparkContext.defaultParallelism * 2
    )


def test_sort_by_location(spark, many_tasks, data_dir, lines):
    ordered = sorted(
        lines, key=lambda line: (line.file_name, line.offset, line.file_id)
    )
    expected = [
        (position, line.file_id, line.file_name, line.offset)
        for position, line in enumerate(ordered, 1)
    ]
    assert_same_rows(files.sort_by_location(spark, data_dir), expected)


def test_compact_small_files(spark, data_dir, lines):
    assert_same_rows(
        files.compact_small_files(spark, data_dir),
        [(0, line.unmarked) for line in lines],
    )


def test_traffic_report_compressed(spark, data_dir, lines):
    totals = brute_force.sorted_totals(line.text for line in lines)
    expected = [(*row, position) for position, row in enumerate(totals, 1)]
    assert_same_rows(reports.traffic_report_compressed(spark, data_dir), expected)


def test_combined_feed_totals(spark, data_dir, duck, lines):
    feeds = [
        dict(
            query_with_shared_views(
                duck,
                "SELECT phone, sum(bytes) FROM latest_versions WHERE phone IS NOT NULL GROUP BY phone",
            )
        ),
        dict(
            query_with_shared_views(duck, "SELECT phone, total_flow FROM phone_totals")
        ),
        {
            phone: total
            for phone, _, _, total in brute_force.sorted_totals(
                line.text for line in lines
            )
        },
    ]
    totals_by_phone = {
        phone: [feed.get(phone, 0) for feed in feeds] for phone in set().union(*feeds)
    }
    expected = [
        (phone, *feed_totals, sum(feed_totals))
        for phone, feed_totals in totals_by_phone.items()
    ]
    assert_same_rows(phones.combined_feed_totals(spark, data_dir), expected)


def test_file_inventory(spark, data_dir, unpacked):
    expected = []
    for file in unpacked:
        stored = file["file_bytes"]
        decompressed = file["plain"]
        stats = (
            (None, None)
            if decompressed is None
            else (len(decompressed), len(brute_force.split_lines(decompressed)))
        )
        stored_bytes = None if stored is None else len(stored)
        expected.append(
            (file["file_id"], file["codec"], file["state"], stored_bytes, *stats)
        )
    assert_same_rows(files.file_inventory(spark, data_dir), expected)


def test_duplicate_files(spark, data_dir, unpacked):
    ids_by_content = defaultdict(list)
    for file in sorted(
        unpacked, key=lambda file: (file["modified_at"], file["file_id"])
    ):
        ids_by_content[file["plain"]].append(file["file_id"])
    expected = [
        (file_id, ids[0], len(ids), len(content))
        for content, ids in ids_by_content.items()
        if content and len(ids) > 1
        for file_id in ids
    ]
    assert_same_rows(files.duplicate_files(spark, data_dir), expected)


def test_rejected_lines_located(spark, data_dir, lines):
    parse_results = [
        (line.file_id, line.offset, line.line_id, brute_force.record(line.text))
        for line in lines
    ]
    expected = [row for row in parse_results if isinstance(row[-1], str)]
    assert_same_rows(files.rejected_lines_located(spark, data_dir), expected)


def test_top_phone_evidence(spark, data_dir, lines):
    by_phone = defaultdict(list)
    for line in lines:
        if isinstance(record := brute_force.record(line.text), tuple):
            by_phone[record[0]].append(
                (-record[1] - record[2], line.file_id, line.offset)
            )
    top_phones = brute_force.sorted_totals(line.text for line in lines)[:100]
    expected = [
        (phone_rank, phone, total, line_rank, file_id, offset, -negated_flow)
        for phone_rank, (phone, _, _, total) in enumerate(top_phones, 1)
        for line_rank, (negated_flow, file_id, offset) in enumerate(
            sorted(by_phone[phone])[:3], 1
        )
    ]
    assert_same_rows(files.top_phone_evidence(spark, data_dir), expected)


def test_age_log_archive(spark, data_dir):
    files_by_id = {
        file["file_id"]: file for file in brute_force.read_decompressed_files(data_dir)
    }
    as_of_date = max(
        (file["modified_at"].date() for file in files_by_id.values()), default=None
    )
    tiers = {"fast": [], "dense": [], "totals": []}
    for file in files_by_id.values():
        if file["plain"] and not any(
            segment.startswith(("_", ".")) for segment in file["folder"].split("/")
        ):
            age_days = (as_of_date - file["modified_at"].date()).days
            tier = "fast" if age_days < 7 else "dense" if age_days < 28 else "totals"
            tiers[tier] += [text for _, text in brute_force.split_lines(file["plain"])]
    result = files.age_log_archive(spark, data_dir)
    assert result.columns == ["tier", "phone", "up_flow", "down_flow", "total_flow"]
    assert_same_rows(
        result,
        [
            (tier, *row)
            for tier, tier_lines in tiers.items()
            for row in brute_force.sorted_totals(tier_lines)
        ],
    )
