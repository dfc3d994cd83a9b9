"""End-to-end tests for the report jobs, from input files to output files. The malformed input is synthetic."""

import bz2
import gzip
import zlib

import pytest

from cellmeter.errors import RejectedInputError
from cellmeter.operators.parsing import extract_records
from cellmeter.operators.totals import sum_by_phone
from cellmeter.plans import reports
from cellmeter.plans.reports import ReportOptions
from cellmeter.queries.reports import balanced_phone_shards
from cellmeter.session import JOB_SETTINGS, settings
from cellmeter.sources.text import read_lines, read_report
from tests import brute_force, odd_tables
from tests.odd_tables import BOM
from tests.support import (
    assert_same_rows,
    read_file_contents,
    make_log_line,
    write_files,
    read_output_lines,
)

LOG = "\n".join(
    [
        make_log_line("9", 1, 2),
        make_log_line("150", 5, 5),
        "too\tshort",
        make_log_line("10", 2, 1),
        make_log_line("150", -1, 90, "400"),
    ]
)
BY_PHONE = ["10\t2\t1\t3", "150\t4\t95\t99", "9\t1\t2\t3"]
BY_TOTAL = ["150\t4\t95\t99", "10\t2\t1\t3", "9\t1\t2\t3"]
BAD_LINE = make_log_line("130", "1.5", 7)


@pytest.fixture
def logs(tmp_path):
    return write_files(tmp_path / "in", {"a.dat": LOG})


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "reports" / "out")


def read_quarantine(spark, output_path):
    return spark.read.parquet(f"{output_path}/{reports.QUARANTINE}").selectExpr(
        "substring_index(file_path, '/', -1)", "line", "reason", "line_count"
    )


def test_traffic_report_writes_outputs_sorted_by_phone_and_by_total(spark, logs, out):
    assert reports.traffic_report(spark, logs, out + "/") == out + "_sorted"
    assert read_output_lines(out) == BY_PHONE
    assert read_output_lines(out + "_sorted") == BY_TOTAL


@pytest.mark.parametrize(("source", "copies"), [("a.dat", 1), ("*.dat*", 3), ("", 4)])
def test_reads_file_glob_or_directory_with_mixed_codecs(
    spark, tmp_path, out, source, copies
):
    log = make_log_line("130", 1, 2).encode()
    files = {
        "a.dat": BOM.encode() + log,
        "b.dat.gz": gzip.compress(log + b"\r\n"),
        "_skipped": log,
        "empty": b"",
    }
    files |= {
        "c.dat.bz2": bz2.compress(log + b"\r"),
        "deeper/d.deflate": zlib.compress(log),
    }
    reports.sum_report(spark, f"{write_files(tmp_path / 'in', files)}/{source}", out)
    assert read_output_lines(out) == [f"130\t{copies}\t{2 * copies}\t{3 * copies}"]


@pytest.mark.parametrize("phone", ["", " 1 ", '"1"', BOM + "1"])
def test_phones_round_trip_unchanged(spark, tmp_path, out, phone):
    reports.sum_report(
        spark, write_files(tmp_path / "in", {"a": make_log_line(phone, 1, 2)}), out
    )
    # Readers strip a file's leading BOM, so a phone that starts with a BOM needs an extra one prepended.
    assert read_output_lines(out) == [f"{BOM * phone.startswith(BOM)}{phone}\t1\t2\t3"]
    assert read_report(spark, out).first().phone == phone


def test_sort_and_merge_preserve_leading_bom_in_phone(spark, tmp_path, out):
    source = write_files(tmp_path / "in", {"a": f"a\t1\t1\n{BOM}1\t5\t5"})
    sorted_once = reports.sort_report(spark, source, out)
    sorted_twice = reports.sort_report(spark, sorted_once, out + "2")
    merged = reports.merge_reports(spark, [sorted_twice], out + "3")
    assert (
        read_output_lines(sorted_once)
        == read_output_lines(sorted_twice)
        == read_output_lines(merged)
    )
    assert_same_rows(
        read_report(spark, merged).select("phone", "line_pos"),
        [(BOM + "1", 1), ("a", 2)],
    )


@pytest.mark.parametrize("check_archives", [False, True])
@pytest.mark.parametrize("glob", ["", "/*", "/*/*"])
def test_glob_skips_hidden_directories(spark, tmp_path, out, glob, check_archives):
    file_names = ["day [1]/a", "_temporary/a", ".staging/a", "_draft-1/a"]
    source = write_files(
        tmp_path / "_in", dict.fromkeys(file_names, make_log_line("130", 1, 2))
    )
    reports.sum_report(
        spark, source + glob, out, ReportOptions(check_archives=check_archives)
    )
    assert read_output_lines(out) == ["130\t1\t2\t3"]


def test_report_glob_excludes_quarantine(spark, tmp_path, out):
    reports.sum_report(
        spark, write_files(tmp_path / "in", {"a": f"{LOG}\n{BAD_LINE}"}), out
    )
    assert (
        read_output_lines(reports.sort_report(spark, f"{out}/*", out, strict=True))
        == BY_TOTAL
    )


def test_rejects_plain_text_with_bz2_extension(spark, tmp_path, out):
    with pytest.raises(RejectedInputError, match="not a bzip2 archive"):
        reports.sum_report(spark, write_files(tmp_path / "in", {"a 1%.bz2": LOG}), out)


@pytest.mark.parametrize("single_file", [False, True])
def test_sort_order_is_preserved_across_part_files(
    spark, many_tasks, tmp_path, out, single_file
):
    lines = [make_log_line(i * 7919 % 1000, i % 13, i % 5) for i in range(2000)]
    source = write_files(tmp_path / "in", {"a": "\n".join(lines)})
    report = reports.traffic_report(
        spark, source, out, ReportOptions(single_file=single_file)
    )
    expected = ["\t".join(map(str, row)) for row in brute_force.sorted_totals(lines)]
    assert read_output_lines(report) == expected
    assert len(list((tmp_path / "reports").glob("out_sorted/part-*"))) == (
        1 if single_file else 8
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_same_rows(
            read_report(spark, report).select("line_pos", "line"),
            list(enumerate(expected, 1)),
        )


def test_rejected_lines_are_quarantined_with_their_reason(
    spark, tmp_path, logs, out, caplog
):
    caplog.set_level("INFO", "cellmeter")
    write_files(tmp_path / "in", {"b.dat": f"{BAD_LINE}\n{BAD_LINE}"})
    reports.sum_report(spark, logs, out)
    assert read_output_lines(out) == BY_PHONE
    assert_same_rows(read_quarantine(spark, out), [("b.dat", BAD_LINE, "bad_up", 2)])
    assert "2 unusable lines" in caplog.text


def test_strict_mode_ignores_short_lines(spark, logs, out):
    reports.sum_report(spark, logs, out, ReportOptions(strict=True))
    assert read_output_lines(out) == BY_PHONE


@pytest.mark.parametrize(
    ("files", "options"),
    [
        ({"a": BAD_LINE}, {}),
        ({"a": make_log_line("13", 1, 2)}, {"by_prefix": True}),
        ({"a.gz": gzip.compress(LOG.encode())[:-9]}, {"check_archives": True}),
    ],
)
def test_strict_mode_fails_and_publishes_nothing(spark, tmp_path, out, files, options):
    with pytest.raises(RejectedInputError):
        reports.traffic_report(
            spark,
            write_files(tmp_path / "in", files),
            out,
            ReportOptions(strict=True, **options),
        )
    assert not list(tmp_path.glob("reports/*"))


def test_overflow_fails_even_with_ansi_mode_disabled(spark, tmp_path, out):
    source = write_files(
        tmp_path / "in",
        {"a": make_log_line("130", 2**63 - 1, 0), "b": make_log_line("130", 1, 0)},
    )
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        Exception, match="(?i)overflow"
    ):
        reports.traffic_report(spark, source, out)
    assert not list(tmp_path.glob("reports/*"))


@pytest.mark.parametrize("taken", ["out", "out_sorted"])
def test_existing_output_is_not_overwritten(spark, tmp_path, logs, out, taken):
    before = read_file_contents(
        write_files(
            tmp_path / "reports",
            {f"{taken}/part-0": "precious", f"{taken}/_SUCCESS": ""},
        )
    )
    with pytest.raises(FileExistsError):
        reports.traffic_report(spark, logs, out)
    assert read_file_contents(tmp_path / "reports") == before


@pytest.mark.parametrize("options", [ReportOptions(), ReportOptions(by_prefix=True)])
def test_interrupted_job_resumes_from_totals_without_rereading_logs(
    spark, tmp_path, logs, out, options
):
    reports.sum_report(spark, logs, out, options)
    write_files(tmp_path / "in", {"a.dat": make_log_line("139", 1, 1)})
    assert (
        read_output_lines(reports.traffic_report(spark, logs, out, options))
        == BY_TOTAL[: 1 if options.by_prefix else 3]
    )


def test_job_does_not_resume_from_totals_of_different_input(spark, tmp_path, logs, out):
    reports.sum_report(spark, logs, out)
    with pytest.raises(FileExistsError):
        reports.traffic_report(spark, write_files(tmp_path / "other", {"a": LOG}), out)


def test_job_restores_session_config_and_leaves_no_cached_data(spark, logs, out):
    before = spark.conf.getAll
    reports.traffic_report(spark, logs, out)
    assert spark.conf.getAll == before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_prefix_routing_splits_skewed_bucket_across_tasks(
    spark, many_tasks, tmp_path, out
):
    phones = [f"13{i:04d}" for i in range(400)] + ["150", "189", "+86", "x"]
    source = write_files(
        tmp_path / "in",
        {"a": "\n".join(make_log_line(phone, 1, 1) for phone in phones)},
    )
    report = reports.traffic_report(spark, source, out, ReportOptions(by_prefix=True))
    buckets = [
        [line.split("\t")[0] for line in read_output_lines(f"{out}/bucket={bucket_id}")]
        for bucket_id in range(4)
    ]
    assert buckets == [phones[:400], ["150"], ["189"], ["+86"]]
    assert len(list(tmp_path.glob("reports/out/bucket=0/part-*"))) == 8
    assert len(read_output_lines(report)) == 403
    assert [row.reason for row in read_quarantine(spark, out).collect()] == [
        "bad_prefix"
    ]


def test_single_file_mode_writes_every_bucket_directory_with_at_most_one_file(
    spark, many_tasks, tmp_path, out
):
    lines = [
        make_log_line(f"{prefix}{i}", 1, 1) for prefix in (130, 180) for i in range(50)
    ]
    source = write_files(tmp_path / "in", {"a": "\n".join(lines)})
    reports.sum_report(
        spark, source, out, ReportOptions(by_prefix=True, single_file=True)
    )
    bucket_dirs = sorted(tmp_path.glob("reports/out/bucket=*"))
    assert [len(list(bucket_dir.glob("part-*"))) for bucket_dir in bucket_dirs] == [
        1,
        0,
        1,
        0,
    ]
    assert read_output_lines(bucket_dirs[2]) == sorted(
        f"180{i}\t1\t1\t2" for i in range(50)
    )


def test_corrupt_archive_is_skipped_and_quarantined(spark, tmp_path, logs, out):
    before = read_file_contents(
        write_files(
            tmp_path / "in", {"cut.gz": gzip.compress(f"{LOG}\n".encode() * 9000)[:-9]}
        )
    )
    reports.sum_report(spark, logs, out, ReportOptions(check_archives=True))
    assert read_output_lines(out) == BY_PHONE
    assert_same_rows(read_quarantine(spark, out), [("cut.gz", None, "damaged_file", 1)])
    assert read_file_contents(logs) == before


def test_small_files_are_packed_into_one_partition(spark, tmp_path):
    source = write_files(tmp_path, {f"{i}.dat": LOG for i in range(200)})
    with settings(spark, JOB_SETTINGS | {"spark.sql.files.minPartitionNum": "1"}):
        assert read_lines(spark, source).rdd.getNumPartitions() == 1


def test_sort_job_recomputes_totals_and_keeps_duplicates(spark, tmp_path, out):
    source = write_files(
        tmp_path / "in", {"a": "b\t2\t1\t999\nb\t1\t2\nb\t1\t2\n\na\t+9\t0\t9\textra"}
    )
    report = reports.sort_report(spark, source, out)
    assert [path.name for path in tmp_path.glob("reports/*")] == ["out_sort"]
    assert read_output_lines(report) == [
        "a\t9\t0\t9",
        "b\t1\t2\t3",
        "b\t1\t2\t3",
        "b\t2\t1\t3",
    ]
    assert_same_rows(read_quarantine(spark, report), [("a", "", "short", 1)])
    assert read_output_lines(
        reports.sort_report(spark, report, out + "2", strict=True)
    ) == read_output_lines(report)
    with pytest.raises(FileExistsError):
        reports.sort_report(spark, source, out)
    with pytest.raises(RejectedInputError):
        reports.sort_report(spark, source, out + "3", strict=True)


def test_sort_job_distributes_duplicate_lines_across_tasks(
    spark, many_tasks, tmp_path, out
):
    report = reports.sort_report(
        spark, write_files(tmp_path / "in", {"a": "130\t1\t2\t3\n" * 4000}), out
    )
    assert read_output_lines(report) == ["130\t1\t2\t3"] * 4000
    assert len(list(tmp_path.glob("reports/out_sort/part-*"))) == 8


def test_incremental_merge_matches_full_merge(spark, tmp_path, out):
    monthly_reports = [
        write_files(tmp_path / f"m{i}", {"a": f"a\t{i}\t1\na\t1\t1\np{i}\t5\t5\nbad"})
        for i in range(3)
    ]
    full_report = reports.merge_reports(spark, monthly_reports, out)
    incremental_report = reports.merge_reports(
        spark,
        [
            reports.merge_reports(spark, monthly_reports[:2], out + "1"),
            monthly_reports[2],
        ],
        out + "2",
    )
    assert read_output_lines(full_report) == read_output_lines(incremental_report)
    assert read_output_lines(full_report)[0] == "a\t6\t6\t12"
    assert read_quarantine(spark, full_report).count() == 3


@pytest.mark.parametrize("phone", ["", BOM + "1"])
def test_first_phone_in_shard_round_trips_unchanged(spark, tmp_path, phone):
    archive = odd_tables.write(
        tmp_path, {"log_lines": [{"line": make_log_line(phone, 1, 2)}]}
    )
    assert_same_rows(balanced_phone_shards(spark, archive), [(0, phone, 1, 2, 3)])


def test_leading_bom_is_preserved_in_every_shard_written_by_a_task(spark, tmp_path):
    phones = [(f"{BOM}{i}",) for i in range(40)]
    archive = odd_tables.write(
        tmp_path,
        {"log_lines": [{"line": make_log_line(phone, 1, 2)} for (phone,) in phones]},
    )
    assert_same_rows(balanced_phone_shards(spark, archive).select("phone"), phones)


def test_shard_index_records_first_and_last_phone_per_shard(
    spark, many_tasks, tmp_path, out
):
    source = write_files(
        tmp_path / "in", {"a": "\n".join(make_log_line(i**3, 1, 1) for i in range(100))}
    )
    reports.shard_report(sum_by_phone(extract_records(read_lines(spark, source))), out)
    shards = [
        [line.split("\t")[0] for line in read_output_lines(f"{out}/shard={shard_id}")]
        for shard_id in range(16)
    ]
    assert sum(shards, []) == sorted(str(i**3) for i in range(100))
    assert {len(shard) for shard in shards} == {6, 7}
    expected_index = [
        (shard_id, shard[0], shard[-1], len(shard))
        for shard_id, shard in enumerate(shards)
    ]
    assert_same_rows(spark.read.parquet(f"{out}/{reports.SHARD_INDEX}"), expected_index)
