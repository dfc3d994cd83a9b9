import hmac
import os
import subprocess
import sys
from pathlib import Path

import pytest

from cellmeter import cli
from cellmeter.plans.incremental import DailyReports, LifetimeTotals
from cellmeter.queries import catalog
from cellmeter.sinks.store import Store
from cellmeter.sources.text import read_report
from cellmeter.streaming.logs import PhoneTotals
from tests.support import (
    MONDAY,
    assert_matches_sql,
    assert_same_rows,
    flows,
    create_df,
    make_log_line,
    write_files,
    read_output_lines,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture
def logs(tmp_path):
    return write_files(
        tmp_path / "in",
        {"a.dat": f"{make_log_line('130', 1, 2)}\n{make_log_line('130', 'x', 2)}"},
    )


@pytest.mark.parametrize("command", ["traffic-report", "sum-report", "sort-report"])
@pytest.mark.parametrize("paths", [[], ["in"], ["in", "out", "more"]])
def test_wrong_argument_count_returns_minus_one(run, command, paths):
    assert run(command, *paths) == -1


def test_reports_return_zero_on_success_and_one_on_failure(run, logs, tmp_path):
    output_dir = tmp_path / "out"
    assert run("traffic-report", tmp_path / "missing", output_dir) == 1
    assert run("traffic-report", logs, output_dir, "--strict") == 1
    assert run("traffic-report", logs, output_dir) == 0
    assert run("sum-report", logs, output_dir) == 1
    assert run("sort-report", output_dir, output_dir, "--single-file") == 0
    assert (
        run(
            "merge-reports",
            f"{output_dir}_sort",
            f"{output_dir}_sorted",
            tmp_path / "merged",
        )
        == 0
    )
    assert run("shard-report", tmp_path / "merged", tmp_path / "shards") == 0
    assert (
        read_output_lines(tmp_path / "merged")
        == read_output_lines(tmp_path / "shards/shard=0")
        == ["130\t2\t4\t6"]
    )


@pytest.mark.parametrize("command", ["compact", "listing"])
def test_file_jobs_preserve_line_count(run, logs, tmp_path, command):
    assert run(command, logs, tmp_path / "out") == 0
    assert len(read_output_lines(tmp_path / "out")) == 2


def test_query_writes_result(spark, run, awkward_dir, tmp_path):
    assert run("query", "prefix_rollup", awkward_dir, tmp_path / "out") == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), "prefix_rollup", awkward_dir
    )


@pytest.mark.parametrize("name", cli.MODELS)
def test_fit_saves_model_for_inference(spark, run, awkward_dir, tmp_path, name):
    records_path = f"{awkward_dir}/flow_records.parquet"
    assert run("fit", name, records_path, tmp_path / "out") == 0
    assert (
        list(tmp_path.glob("out/fit/*"))
        and spark.read.parquet(f"{tmp_path}/out/results").count()
    )
    inference_args = (
        ["score", "--model", tmp_path / "out", name]
        if name in cli.SCORERS
        else ["forecast"]
    )
    assert run(*inference_args, records_path, tmp_path / "applied") == 0
    assert spark.read.parquet(f"{tmp_path}/applied").count()


def test_inspect_reports_on_input_files(spark, run, logs, tmp_path):
    # The corrupt archive is synthetic test data.
    extra_files = {
        "copy": Path(logs, "a.dat").read_bytes(),
        "_staging/b.gz": "x",
        "empty": "",
        "bad.gz": "x",
    }
    write_files(Path(logs), extra_files)

    def run_inspection(name, *columns):
        assert run("inspect", name, logs, tmp_path / name) == 0
        return spark.read.parquet(f"{tmp_path}/{name}").selectExpr(
            "substring_index(file_path, '/in/', -1)", *columns
        )

    skipped_files = [
        ("_staging/b.gz", "hidden", None),
        ("empty", "empty", 0),
        ("bad.gz", "damaged", None),
    ]
    valid_files = [("a.dat", "ok", 2), ("copy", "ok", 2)]
    assert_same_rows(
        run_inspection("inventory", "file_state", "line_count"),
        valid_files + skipped_files,
    )
    assert_same_rows(
        run_inspection("duplicates", "group_size"), [("a.dat", 2), ("copy", 2)]
    )
    assert_same_rows(
        run_inspection("rejected-lines", "reason"),
        [("a.dat", "bad_up"), ("copy", "bad_up")],
    )
    assert_same_rows(
        run_inspection("evidence", "total_flow", "line_flow"),
        [("a.dat", 6, 3), ("copy", 6, 3)],
    )


@pytest.mark.parametrize("codec", ["lz4", "snappy"])
def test_lz4_and_snappy_are_decompressed_or_rejected(spark, run, tmp_path, codec):
    spark.createDataFrame(
        [(make_log_line("130", 1, 2),)] * 100, "line string"
    ).write.text(f"{tmp_path}/in", codec)
    assert run("sum-report", tmp_path / "in", tmp_path / "out", "--check-archives") == 0
    assert read_output_lines(tmp_path / "out") == ["130\t100\t200\t300"]
    assert run("inspect", "inventory", tmp_path / "in", tmp_path / "inventory") == 1
    assert run("listing", tmp_path / "in", tmp_path / "listing") == 1


def test_update_ingests_each_file_once_and_rejects_modified_files(spark, run, tmp_path):
    for _ in range(2):
        flows(spark, {"phone": "a", "started_at": MONDAY, "up_flow": 1}).write.parquet(
            f"{tmp_path}/in", "append"
        )
        for _ in range(2):
            assert (
                run("update", "daily-reports", tmp_path / "in", tmp_path / "store") == 0
            )
    assert_same_rows(
        DailyReports(spark, f"{tmp_path}/store").lines().select("phone", "up_flow"),
        [("a", 2)],
    )
    for path in tmp_path.glob("in/*.parquet"):
        os.utime(path, (0, MONDAY.timestamp()))
    assert run("update", "daily-reports", tmp_path / "in", tmp_path / "store") == 1


def test_stream_close_flushes_open_hourly_windows(spark, run, tmp_path):
    flows(spark, {"phone": "a", "started_at": MONDAY, "up_flow": 1}).write.parquet(
        f"{tmp_path}/in"
    )
    assert (
        run("stream", "hourly-totals", tmp_path / "in", tmp_path / "store", "--close")
        == 0
    )
    assert run("export", "hourly-totals", tmp_path / "store", tmp_path / "out") == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [(MONDAY, "a", 1, 1, 0, 1)])


def test_describe_documents_every_query(run, capsys):
    assert run("describe") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
    for name, query in catalog().items():
        assert "\n\n" in query.__doc__ and cli.describe(name).startswith(
            query.__doc__.splitlines()[0]
        )


def test_initialises_lifetime_totals_from_text_reports(spark, run, tmp_path):
    assert (
        run(
            "open-totals",
            write_files(tmp_path / "old", {"a": "130\t1\t2\t3"}),
            tmp_path / "out",
        )
        == 0
    )
    assert_same_rows(
        LifetimeTotals(spark, f"{tmp_path}/out").totals(), [("130", 3, 1, 2, 3, None)]
    )


@pytest.mark.parametrize("name", ["phone-totals", "gateway-outages"])
def test_stream_processes_available_data_and_stops(spark, run, logs, tmp_path, name):
    create_df(spark, "flow_records", [{"flow_id": 1}]).write.parquet(
        f"{tmp_path}/records"
    )
    for _ in range(2):
        assert (
            run(
                "stream",
                name,
                logs if name == "phone-totals" else tmp_path / "records",
                tmp_path / "out",
            )
            == 0
        )
    assert Store(spark, f"{tmp_path}/out").progress == {"batch_no": 0}


def test_stream_processes_backlog_in_micro_batches(spark, run, logs, tmp_path):
    write_files(Path(logs), {"b.dat": make_log_line("130", 10, 20)})
    assert (
        run("stream", "phone-totals", logs, tmp_path / "store", "--batch-bytes", 1) == 0
    )
    assert Store(spark, f"{tmp_path}/store").progress == {"batch_no": 1}
    assert run("export", "phone-totals", tmp_path / "store", tmp_path / "out") == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [("130", 2, 11, 22, 33)])
    assert run("retired", tmp_path / "store", tmp_path / "retired.txt") == 0
    (retired_totals_path,) = (tmp_path / "retired.txt").read_text().splitlines()
    assert (
        Path(retired_totals_path).name.startswith("totals-")
        and Path(retired_totals_path).exists()
    )


def test_stream_ingests_files_regardless_of_age(spark, run, logs, tmp_path):
    assert run("stream", "phone-totals", logs, tmp_path / "store") == 0
    write_files(Path(logs), {"late.dat": make_log_line("130", 10, 20)})
    os.utime(Path(logs, "late.dat"), (0, MONDAY.timestamp()))
    assert run("stream", "phone-totals", logs, tmp_path / "store") == 0
    assert_same_rows(
        PhoneTotals(spark, f"{tmp_path}/store").result(), [("130", 2, 11, 22, 33)]
    )


def test_package_runs_as_main_module(logs, tmp_path):
    command = [
        sys.executable,
        "-m",
        "cellmeter",
        "traffic-report",
        logs,
        f"{tmp_path}/out",
        "--check-archives",
    ]
    environment = os.environ | {
        "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"
    }
    subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        env=environment,
        check=True,
        timeout=300,
    )
    assert read_output_lines(tmp_path / "out_sorted") == ["130\t1\t2\t3"]


def test_tiers_archive_by_dated_folders_and_exports_totals(spark, run, tmp_path):
    daily_files = {
        "day=2024-01-01/a": make_log_line("p", 1, 2),
        "2024-01-29/a": make_log_line("p", 10, 20),
    }
    source = write_files(tmp_path / "in", daily_files)
    archive = tmp_path / "archive"
    assert (
        run("age", source, archive, "--before", "2000-01-01") == 0
        and not archive.exists()
    )
    assert run("age", source, archive, "--dated-folders") == 0
    assert run("export", "ageing-archive", archive, tmp_path / "out") == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [("totals", "p", 1, 2, 3), ("fast", "p", 10, 20, 30)],
    )


def test_statements_and_pseudonymise_commands_apply_options(spark, run, tmp_path):
    source = f"{tmp_path}/in"
    flows(
        spark, *[{"phone": "p", "host": "s", "started_at": MONDAY, "up_flow": 4}] * 2
    ).write.parquet(source)
    assert run("statements", source, tmp_path / "statements", "--allowance", 5) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/statements").select("item_no", "charged_flow"),
        [(1, 0), (2, 3)],
    )
    # The secret is a dummy value for this test.
    secrets_dir = write_files(
        tmp_path / "keys", {"good": "made-up secret\n", "blank": "\n"}
    )
    output_dir = tmp_path / "export"
    assert (
        run("pseudonymise", source, output_dir, "--secret-file", f"{secrets_dir}/blank")
        == 1
    )
    assert (
        run(
            "pseudonymise",
            source,
            output_dir,
            "--secret-file",
            f"{secrets_dir}/good",
            "--min-phones",
            1,
        )
        == 0
    )
    pseudonym = hmac.digest(b"made-up secret", b"p", "sha256").hex()
    assert_same_rows(
        spark.read.parquet(str(output_dir)).select("pseudonym", "site"),
        [(pseudonym, "s")] * 2,
    )
