"""Reading and rewriting landing areas. The damaged files are made up for the tests."""

import gzip
import random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cellmeter import session
from cellmeter.errors import ReconciliationError
from cellmeter.plans import files
from cellmeter.session import MIB
from cellmeter.sources import landing, unpack
from tests import brute_force
from tests.odd_tables import BOM, COMPRESSORS
from tests.support import (
    assert_same_rows,
    read_file_contents,
    write_files,
    read_output_lines,
)

BYTE_FRAGMENTS = [
    b"\n",
    b"\r",
    b"\r\n",
    b"a",
    b"long line",
    b"\xff",
    b"\xe4\xb8",
    b"\x0b\x1c",
    BOM.encode(),
]
CONTENT = st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1, max_size=30).map(
    b"".join
)
SUFFIXES = st.sampled_from(list(COMPRESSORS))


def make_file_row(content: bytes, suffix: str = "") -> dict:
    return {
        "file_bytes": content,
        "codec": landing.CODECS.get(suffix, "plain"),
        "listed_state": None,
    }


def lines_with_offsets(blocks) -> list[tuple[int, str]]:
    return [
        line
        for block in blocks
        for line in zip(block["offsets"], block["text"].split("\n"), strict=True)
    ]


@settings(max_examples=300, database=None)
@given(CONTENT, CONTENT, SUFFIXES, st.integers(1, 9))
def test_lines_depend_on_neither_codec_nor_members_nor_block_size(
    first, second, suffix, block_bytes
):
    with patch.multiple(unpack, BLOCK_BYTES=block_bytes, HELD_BLOCKS=5):
        blocks = unpack.file_blocks(
            make_file_row(
                COMPRESSORS[suffix](first) + COMPRESSORS[suffix](second), suffix
            )
        )
        assert lines_with_offsets(blocks) == brute_force.split_lines(first + second)


@pytest.mark.parametrize("split_bytes", [5, 1000])
def test_splits_of_plain_files_give_every_line_once_at_its_offset(
    spark, tmp_path, split_bytes
):
    draw = random.Random(split_bytes)
    plain = [
        b"".join(draw.choices(BYTE_FRAGMENTS, k=draw.randint(1, 12))) for _ in range(40)
    ]
    plain += [
        BOM.encode() + rest for rest in (b"", b"\n", b"\r", b"a", b"a\r\nb\n")
    ] + [b"abc", b"\n"]
    source = write_files(
        tmp_path, {str(no): content for no, content in enumerate(plain)}
    )
    expected = [
        (str(no), *line)
        for no, content in enumerate(plain)
        for line in brute_force.split_lines(content)
    ]
    with session.settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        assert_same_rows(
            landing.read_located_lines(spark, source).select(
                "file_name", "byte_offset", "line"
            ),
            expected,
        )
        unmarked = [
            (line if offset else line.removeprefix(BOM),)
            for _, offset, line in expected
        ]
        assert_same_rows(
            landing.read_lines_outer(spark, source).select("line"), unmarked
        )


@pytest.mark.parametrize("suffix", landing.CODECS)
@pytest.mark.parametrize("member", [0, 1, 2])
@pytest.mark.parametrize("part", ["header", "data", "checksum"])
def test_one_flipped_byte_in_any_member_is_damage(suffix, member, part):
    members = [
        bytearray(COMPRESSORS[suffix](text))
        for text in (b"one\ntwo\n", b"three\nfour\n", b"five\nsix")
    ]
    assert (
        unpack.file_summary(make_file_row(b"".join(members), suffix))[0]["line_count"]
        == 6
    )
    places = {
        "header": 0,
        "data": len(members[member]) // 2,
        "checksum": -6 if suffix == ".gz" else -2,
    }
    members[member][places[part]] ^= 0x55
    file = make_file_row(b"".join(members), suffix)
    assert (
        unpack.file_blocks(file)
        == unpack.file_summary(file)
        == [{"file_state": "damaged"}]
    )


@pytest.mark.parametrize("suffix", landing.CODECS)
def test_an_archive_cut_anywhere_is_damaged(suffix):
    packed = COMPRESSORS[suffix](b"one\ntwo\n" * 20)
    for length in range(1, len(packed)):
        assert unpack.file_blocks(make_file_row(packed[:length], suffix)) == [
            {"file_state": "damaged"}
        ]


def test_a_storage_fault_is_not_taken_for_damage(tmp_path):
    with pytest.raises(FileNotFoundError):
        unpack.file_blocks(
            {
                "codec": "gzip",
                "listed_state": None,
                "task_path": (tmp_path / "gone.gz").as_uri(),
            }
        )


def test_offsets_count_unpacked_bytes_and_names_lose_their_codec(spark, tmp_path):
    content = BOM.encode() + b"a\r\n\xc3\xa9b\rc\xff\n\nd"
    source = write_files(
        tmp_path, {"x 1+%41.dat": content, "in/y.dat.gz": gzip.compress(content)}
    )
    lines = landing.read_located_lines(spark, source)
    texts = {0: BOM + "a", 6: "éb", 10: "c\N{REPLACEMENT CHARACTER}", 13: "", 14: "d"}
    expected = [
        (f"{name}-{offset}", text)
        for name in ("x 1+%41.dat", "y.dat")
        for offset, text in texts.items()
    ]
    assert_same_rows(lines.select("line_id", "line"), expected)


@pytest.mark.parametrize("suffix", ["", ".gz"])
def test_a_large_file_is_streamed_and_shared_among_tasks(
    spark, many_tasks, tmp_path, suffix
):
    content = b"".join(
        b"%d\t%s\r\n" % (no * 7919, b"x" * (no % 400)) for no in range(30_000)
    )
    source = write_files(
        tmp_path, {f"big 补%.dat{suffix}": COMPRESSORS[suffix](content)}
    )
    assert "file_bytes" not in landing.read_files(spark, source).columns
    with session.settings(spark, {"spark.sql.files.maxPartitionBytes": "500000"}):
        lines = landing.read_located_lines(spark, source, large_bytes=50_000)
        rows = lines.select("byte_offset", "line", F.spark_partition_id()).collect()
    assert_same_rows([row[:2] for row in rows], brute_force.split_lines(content))
    assert len({row[2] for row in rows}) >= 3


def test_listing_keeps_the_text_of_each_line(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {"b": "x\ty\n\n", "1/a": "1\n" * 6, "2/a.gz": gzip.compress(b"22\n2")},
    )
    listing = files.write_listing(
        landing.read_located_lines(spark, source), str(tmp_path / "out")
    )
    rows = files.read_listing(spark, listing).orderBy("line_pos").collect()
    assert [row.line for row in rows] == [
        "1",
        "22",
        "1",
        "2",
        "1",
        "1",
        "1",
        "1",
        "x\ty",
        "",
    ]


def test_damaged_files_are_listed_beside_the_unpacked_ones(spark, tmp_path):
    source = write_files(tmp_path / "in", {"good": "a", "bad.gz": "not an archive"})
    lines = files.unpack_landing_area(spark, source, str(tmp_path / "out"))
    assert_same_rows(lines.select("line"), [("a",)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/{files.DAMAGED_FILES}"),
        [(f"file:{source}/bad.gz",)],
    )


@pytest.mark.parametrize("lines", [10, 18_000], ids=["10 kB", "18 MB"])
def test_files_of_any_size_are_read_through_a_mount_table(spark, tmp_path, lines):
    content = (b"x" * 999 + b"\n") * lines
    write_files(
        tmp_path / "in",
        {"plain": content, "stored.gz": gzip.compress(content, 0), "_hidden": "x"},
    )
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.store{lines}.link./logs", (tmp_path / "in").as_uri()
    )
    source = f"viewfs://store{lines}/logs"
    assert (
        landing.read_lines_outer(spark, source).filter("file_state = 'ok'").count()
        == 2 * lines
    )
    assert (
        landing.read_located_lines(spark, source)
        .filter("byte_offset % 1000 = 0")
        .count()
        == 2 * lines
    )
    inventory = landing.inspect_files(landing.read_all_files(spark, source)).select(
        "file_name", "line_count"
    )
    assert_same_rows(
        inventory, [("plain", lines), ("stored.gz", lines), ("_hidden", None)]
    )


def test_plain_files_never_reach_python(spark, tmp_path, capsys):
    landing.read_lines_outer(spark, write_files(tmp_path, {"plain": "a"})).explain()
    above_text_scan, found, _ = capsys.readouterr().out.partition("FileScan text")
    assert found and "Arrow" not in above_text_scan


def test_compaction_shuffles_the_text_once_even_without_automatic_broadcasts(
    spark, tmp_path, capsys
):
    write = DataFrameWriter.text

    def explain_and_write(writer, path):
        writer._df.explain()
        write(writer, path)

    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch.object(DataFrameWriter, "text", explain_and_write):
            files.compact_files(
                spark,
                write_files(tmp_path / "in", {"a": "1", "b": "2"}),
                str(tmp_path / "out"),
            )
    assert capsys.readouterr().out.count(" Exchange ") == 1


def test_compaction_fills_its_files_and_accounts_for_every_source(spark, tmp_path):
    lines = {
        f"gw{no % 3}/{no}.gz": [f"{no}-{row}-{'x' * 200}" for row in range(40 * no + 1)]
        for no in range(80)
    }
    skipped = {
        "gw0/_hidden": ("hidden", b"a"),
        "empty": ("empty", b""),
        "gw1/deep/bad.bz2": ("damaged", b"BZh"),
    }
    sources = {
        name: gzip.compress("\r\n".join(rows).encode()) for name, rows in lines.items()
    }
    source = write_files(
        tmp_path / "in",
        sources | {name: content for name, (_, content) in skipped.items()},
    )
    before = read_file_contents(source)

    out = files.compact_files(spark, source, str(tmp_path / "out"), max_bytes=8 * MIB)

    assert sorted(read_output_lines(out)) == sorted(sum(lines.values(), []))
    sizes = [path.stat().st_size for path in sorted(tmp_path.glob("out/part-*"))]
    assert len(sizes) > 3 and max(sizes) <= 8 * MIB and min(sizes[:-1]) >= 4 * MIB
    output_nos = files.read_compacted(spark, out).select("output_no").distinct()
    assert_same_rows(output_nos, [(no,) for no in range(len(sizes))])
    manifest = spark.read.parquet(f"{out}/{files.MANIFEST}")
    assert_same_rows(
        manifest.selectExpr(
            "substring_index(file_path, '/in/', -1)",
            "file_state",
            "taken",
            "line_count",
        ),
        [(name, "ok", True, len(rows)) for name, rows in lines.items()]
        + [(name, state, False, 0) for name, (state, _) in skipped.items()],
    )
    assert read_file_contents(source) == before


def test_compaction_publishes_nothing_if_a_line_cannot_fit(spark, tmp_path):
    with pytest.raises(ReconciliationError):
        files.compact_files(
            spark,
            write_files(tmp_path / "in", {"a": "x" * 200}),
            str(tmp_path / "out"),
            max_bytes=100,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_compaction_drops_only_the_mark_that_opens_a_file(spark, tmp_path):
    out = files.compact_files(
        spark,
        write_files(tmp_path / "in", {"a": f"{BOM}{BOM}a\n{BOM}b"}),
        str(tmp_path / "out"),
    )
    # The new file needs a mark of its own, or every text reader would drop the one in its first line.
    assert read_output_lines(out) == [BOM + BOM + "a", BOM + "b"]
    assert_same_rows(files.read_compacted(spark, out), [(0, BOM + "a"), (0, BOM + "b")])
