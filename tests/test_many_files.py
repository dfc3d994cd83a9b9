"""Tests that many small files are read without per-file metadata on the driver. The corrupt files are synthetic."""

import random

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from cellmeter.plans import files
from cellmeter.plans.ageing import TieredArchive
from cellmeter.session import KIB, MIB
from cellmeter.sources import landing, listing
from cellmeter.sources.text import scan_text
from tests import brute_force
from tests.odd_tables import BOM, COMPRESSORS
from tests.support import assert_same_rows, make_log_line, write_files

FILE_COUNT = 300
LINE = make_log_line("p", 1, 2)


@pytest.fixture
def mass(tmp_path):
    """Create a landing area with `FILE_COUNT` one-line files per codec, plus a corrupt, an empty and a hidden file."""
    valid_files = {
        f"gw{i % 7}/{i}{suffix}": compress(LINE.encode())
        for i in range(FILE_COUNT)
        for suffix, compress in COMPRESSORS.items()
    }
    return write_files(
        tmp_path / "in",
        valid_files | {"gw0/bad.gz": LINE, "gw1/empty": "", "_staging/a": LINE},
    )


@pytest.fixture
def on_driver(monkeypatch, tmp_path):
    """Track the names of the landing area files that Spark's readers index on the driver."""
    names = []

    def track_input_files(read):
        def wrapper(*args, **kwargs):
            df = read(*args, **kwargs)
            names.extend(
                uri.rpartition("/")[2]
                for uri in df.inputFiles()
                if f"{tmp_path}/in/" in uri
            )
            return df

        return wrapper

    for method in ("load", "text"):
        monkeypatch.setattr(
            DataFrameReader, method, track_input_files(getattr(DataFrameReader, method))
        )
    return names


def test_tiered_archive_ingests_each_file_exactly_once(
    spark, tmp_path, mass, on_driver
):
    archive = TieredArchive(spark, f"{tmp_path}/archive")
    for _ in range(2):
        archive.apply(mass)
    assert_same_rows(
        archive.totals().select("tier", "up_flow"),
        [("fast", FILE_COUNT * len(COMPRESSORS))],
    )
    assert not on_driver


def test_listed_path_size_and_mtime_match_spark_file_metadata(spark, tmp_path):
    names = [
        "a b/c+%41@=,;'",
        "补\u3000\u2028\u0085é",
        'x[1]{2}*?#\\"<|>^`\t',
        "deep/er/still/a",
    ]
    source = write_files(tmp_path / "in 补%", dict.fromkeys(names, LINE))
    metadata = (
        scan_text(spark, source)
        .select("_metadata.*")
        .select("file_path", "file_size", "file_modification_time")
    )
    listed = listing.list_files(spark, source)
    assert_same_rows(
        listed.select("file_path", "stored_bytes", "modified_at"), metadata
    )
    assert_same_rows(
        landing.inspect_files(listed).select("line_count"), [(1,)] * len(names)
    )
    assert_same_rows(
        landing.read_lines_outer(spark, source).select("file_path"),
        metadata.select("file_path"),
    )


def test_hidden_directories_are_listed_only_when_requested(spark, tmp_path):
    source = write_files(tmp_path, {"a": LINE, "_day=1/deep/b": LINE})
    for with_hidden, expected in [
        (False, [("a", None)]),
        (True, [("a", None), ("b", "hidden")]),
    ]:
        assert_same_rows(
            listing.list_files(spark, source, with_hidden).select(
                "file_name", "listed_state"
            ),
            expected,
        )


def test_source_can_span_multiple_viewfs_mounts(spark, tmp_path):
    for name in "ab":
        write_files(tmp_path / name, {"x.gz": COMPRESSORS[".gz"](name.encode())})
        spark._jsc.hadoopConfiguration().set(
            f"fs.viewfs.mounttable.both.link./in/{name}", (tmp_path / name).as_uri()
        )
    lines = landing.read_lines_outer(spark, "viewfs://both/in")
    assert_same_rows(
        lines.select("file_path", "line"),
        [(f"viewfs://both/in/{name}/x.gz", name) for name in "ab"],
    )


def test_compaction_covers_initial_listing_and_ignores_late_files(
    spark, tmp_path, mass, on_driver, monkeypatch
):
    assign_outputs = files._dealt_to_outputs

    def add_late_file_and_assign_outputs(*args):
        write_files(tmp_path / "in", {"late": LINE})
        return assign_outputs(*args)

    monkeypatch.setattr(files, "_dealt_to_outputs", add_late_file_and_assign_outputs)
    out = files.compact_files(spark, mass, f"{tmp_path}/out")
    state_counts = (
        spark.read.parquet(f"{out}/{files.MANIFEST}").groupBy("file_state").count()
    )
    assert_same_rows(
        state_counts,
        [
            ("ok", FILE_COUNT * len(COMPRESSORS)),
            ("damaged", 1),
            ("empty", 1),
            ("hidden", 1),
        ],
    )
    assert_same_rows(
        files.read_compacted(spark, out), [(0, LINE)] * FILE_COUNT * len(COMPRESSORS)
    )
    assert not on_driver


def test_read_located_lines_packs_small_files_into_few_tasks(
    spark, tmp_path, on_driver
):
    rng = random.Random(1)
    fragments = [b"\n", b"\r", b"\r\n", b"a", b"\xff", b"\xed\xa0\x80", BOM.encode()]
    contents = {
        str(i): b"".join(rng.choices(fragments, k=rng.randint(4, 12)))
        for i in range(FILE_COUNT)
    }
    contents["large"] = b"".join(rng.choices(fragments, k=2 * KIB))
    lines = landing.read_located_lines(
        spark, write_files(tmp_path / "in", contents), large_bytes=KIB
    )
    expected = [
        (name, *line)
        for name, content in contents.items()
        for line in brute_force.split_lines(content)
    ]
    assert_same_rows(lines.select("file_name", "byte_offset", "line"), expected)
    assert (
        lines.select(F.spark_partition_id()).distinct().count()
        <= spark.sparkContext.defaultParallelism + 1
    )
    assert on_driver == ["large"]


def test_decompresses_many_files_and_lists_damaged_files(
    spark, tmp_path, mass, on_driver
):
    write_files(tmp_path / "in", {"marked": f"{BOM}a\r\n\r{BOM}b".encode() + b"\xff"})
    lines = files.unpack_landing_area(spark, mass, f"{tmp_path}/out")
    expected = [LINE] * FILE_COUNT * len(COMPRESSORS) + [
        "a",
        "",
        f"{BOM}b\N{REPLACEMENT CHARACTER}",
    ]
    assert_same_rows(lines.select("line"), [(line,) for line in expected])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/{files.DAMAGED_FILES}"),
        [(f"file:{mass}/gw0/bad.gz",)],
    )
    assert not on_driver


def test_mixed_codec_scan_uses_one_task_per_core(spark, tmp_path, mass, on_driver):
    lines = files.unpack_landing_area(spark, mass, f"{tmp_path}/out")
    assert (
        lines.select("scan_task").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert not on_driver


def test_repartition_by_size_fills_partitions_up_to_256_mib(spark):
    sizes = (F.pmod(F.xxhash64("id"), F.lit(4 * MIB)) + 1).alias("stored_bytes")
    total_files = 400 * spark.sparkContext.defaultParallelism
    repartitioned = listing.repartition_by_size(
        spark.range(total_files).select(
            F.col("id").cast("string").alias("file_path"), sizes
        )
    )
    stats = sorted(
        repartitioned.groupBy(F.spark_partition_id())
        .agg(F.sum("stored_bytes"), F.count("*"))
        .collect()
    )
    assert sum(file_count for _, _, file_count in stats) == total_files
    assert (
        max(size for _, size, _ in stats) <= 256 * MIB
        and min(size for _, size, _ in stats[:-1]) > 230 * MIB
    )
