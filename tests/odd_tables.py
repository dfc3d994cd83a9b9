"""Generators for small archive tables of edge-case rows.

All data is synthetic, including the deliberately corrupted lines and archives.
"""

import bz2
import gzip
import random
import zlib
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_INSTANT = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_TEXT = pa.string()
SCHEMAS = {
    "flow_records": pa.schema(
        {"flow_id": _LONG, "started_at": _INSTANT}
        | dict.fromkeys(["phone", "access_point", "ip", "host", "category"], _TEXT)
        | dict.fromkeys(["up_packets", "down_packets", "up_flow", "down_flow"], _LONG)
        | {"status": pa.int32(), "received_at": _INSTANT}
    ),
    "log_lines": pa.schema(
        {
            "entry_id": _LONG,
            "collector": _TEXT,
            "file_path": _TEXT,
            "received_at": _INSTANT,
            "line": _TEXT,
        }
    ),
    "log_files": pa.schema(
        {
            "file_id": _LONG,
            "folder": _TEXT,
            "file_name": _TEXT,
            "modified_at": _INSTANT,
            "file_bytes": pa.binary(),
        }
    ),
    "totals_lines": pa.schema(
        {
            "report_line_id": _LONG,
            "report_month": pa.date32(),
            "file_path": _TEXT,
            "line": _TEXT,
        }
    ),
    "number_blocks": pa.schema(
        {
            "block_id": _LONG,
            "prefix": _TEXT,
            "valid_from": pa.date32(),
            "carrier": _TEXT,
            "area": _TEXT,
        }
    ),
}

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
UNICODE_LINE_SEPARATOR = "\N{LINE SEPARATOR}"
SKEWED_PHONE = "137000000000"
PHONES = [
    *[
        f"{prefix}00000001"
        for prefix in (129, 130, 139, 140, 149, 150, 159, 160, 179, 180, 189, 190)
    ],
    *[
        "",
        "13",
        "9",
        "10",
        "+8613000000001",
        "008613000000001",
        "130-0000-0001",
        " 13000000001",
        "-13",
        "+86",
    ],
    *[
        '"13000000001"',
        "１３０００００００01",
        "unknown",
        "UNKNOWN",
        "1 3",
        "a%41+b\\",
        "\N{GRINNING FACE}",
    ],
    *["\N{FULLWIDTH TILDE}", f"{BOM}130", f"13{UNICODE_LINE_SEPARATOR}"],
]
BAD_NUMBERS = [
    "",
    " 5",
    "5 ",
    "1.5",
    "2.00",
    "1e3",
    "many",
    "１２",
    "+",
    str(2**63),
    f"7{UNICODE_LINE_SEPARATOR}",
    "0x1F",
]
# A Wednesday, so that the following days span a week boundary, a leap day and a month boundary.
START = datetime(2024, 2, 28, tzinfo=timezone.utc)
COMPRESSORS = {
    "": bytes,
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".deflate": zlib.compress,
}


def _generate_phone(rng: random.Random) -> str:
    return SKEWED_PHONE if rng.random() < 0.35 else rng.choice(PHONES)


def _generate_number(rng: random.Random) -> str:
    if rng.random() < 0.08:
        return rng.choice(BAD_NUMBERS)
    return rng.choice(
        ["0", "10", "10", "+5", "-7", "007", "-0", "5000000000", "0" * 25 + "3"]
    )


def _generate_log_line(rng: random.Random) -> str:
    millis = str(int(START.timestamp() * 1000) + rng.randrange(4) * 43_200_000)
    fields = [
        rng.choice(
            [millis] * 5
            + [
                BOM + millis,
                BOM * 2 + millis,
                "",
                "170",
                "0000000000000",
                "+" + millis[1:],
            ]
        ),
        _generate_phone(rng),
        *[
            rng.choice([value, value, ""])
            for value in ("ap:net", "10.0.0.1", 'ho"st', "météo")
        ],
        *[_generate_number(rng) for _ in range(4)],
        rng.choice(["200"] * 5 + ["404", "", "", "20", "+20", UNICODE_LINE_SEPARATOR]),
    ]
    variants = [fields] * 8 + [
        fields[: rng.randrange(11)],
        fields[:2] + fields[8:],
        fields + ["x"],
        fields + ["", ""],
    ]
    return rng.choice(
        ["\t".join(rng.choice(variants))] * 30
        + ["", "\t" * 12, "time\tphone\tup\tdown\tstatus"]
    )


def _generate_log_lines(rng: random.Random) -> list[dict]:
    lines = [_generate_log_line(rng) for _ in range(700)] + [None] * 10
    lines += rng.choices(lines, k=150) + [BOM + line + "\t" for line in lines[:30]]
    # Add many zero-traffic phones to create ties on totals.
    lines += [f"1\t1881000{i:04d}\t0\t0\t200" for i in range(25)]
    deliveries = [
        {
            "collector": rng.choice(["gw1", "gw2", ""]),
            "file_path": rng.choice(
                [f"gw/{i}.dat", "gw/again.dat", "GW/again.dat", f"gw/{i // 2}.dat"]
            ),
            "received_at": START + timedelta(hours=12 * rng.randrange(20)),
        }
        for i in range(40)
    ]
    rows = [
        {"entry_id": 7 * i - 100, "line": line} | rng.choice(deliveries)
        for i, line in enumerate(lines)
    ]
    # Add a file whose only phone is dropped when a later delivery with no valid lines supersedes it.
    for i, line in enumerate(["1\t13999999999\t5\t5\t200", None]):
        delivery = {
            "collector": "gw1",
            "file_path": "lost",
            "received_at": START + timedelta(days=9 * i),
        }
        rows.append({"entry_id": 10**12 + i, "line": line} | delivery)
    return rows


def _generate_log_files(rng: random.Random) -> list[dict]:
    def generate_body(num_lines: int) -> bytes:
        line_endings = rng.choice(
            [[b"\n"], [b"\r\n"], [b"\r"], [b"\n", b"\r", b"\r\n"]]
        )
        body = b"".join(
            _generate_log_line(rng).encode() + rng.choice(line_endings)
            for _ in range(num_lines)
        )
        body = body.replace(
            b"unknown", rng.choice([b"un\xffknown", b"\xed\xa0\x80", b"cut\xe4\xb8"])
        )
        return rng.choice([b"", BOM.encode()]) + rng.choice(
            [body, body.rstrip(b"\r\n")]
        )

    names = [
        "a.dat",
        "a.dat",
        "b c+d%20.dat",
        "补传.log",
        "x:y[1]*?.dat",
        "id=1@2",
        "tab\tname",
        "UP.GZ",
        "z._COPYING_",
    ]
    bodies = [generate_body(rng.randrange(1, 25)) for _ in range(24)] + [
        generate_body(200),
        b"\n",
        BOM.encode(),
        b"",
    ]
    files = []
    for body in bodies + rng.choices(bodies, k=10) + [b""]:
        suffix = rng.choice(list(COMPRESSORS))
        files.append((rng.choice(names) + suffix, COMPRESSORS[suffix](body)))
    for suffix, compress in list(COMPRESSORS.items())[1:]:
        files += [
            ("two" + suffix, compress(bodies[0][:40]) + compress(bodies[0][40:])),
            ("cut" + suffix, compress(bodies[24])[:-3]),
            ("plain" + suffix, bodies[1]),
            ("none" + suffix, b""),
        ]
    files += [(name, bodies[2]) for name in ("_hidden.dat", ".hidden.gz", "_a=b")]
    files += [
        ("null.dat", None),
        ("_null", None),
        ("补" * 80 + ".gz", gzip.compress(bodies[3])),
        ("", bodies[4]),
    ]
    return [
        {
            "file_id": 9 - 3 * i if i % 2 else 10**i % 10**15 + i,
            "folder": rng.choice(["gw1", "gw1", "resent/1", "_staging", "../up", ""]),
            "file_name": name,
            "modified_at": START + timedelta(days=rng.randrange(2)),
            "file_bytes": content,
        }
        for i, (name, content) in enumerate(files)
    ]


def _generate_totals_lines(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(300):
        fields = [
            _generate_phone(rng),
            _generate_number(rng),
            _generate_number(rng),
            rng.choice(["20", "+20", "10", "", "stale"]),
            "extra",
        ]
        rows.append(
            {
                "report_line_id": i * rng.choice([1, 1, 5003]) * 300 + i,
                "report_month": date(2023, rng.choice([1, 2, 5, 6]), 1),
                "file_path": rng.choice(["main.txt", "supplement.txt"]),
                "line": rng.choice(
                    ["\t".join(fields[: rng.choice([2, 3, 4, 4, 4, 5])])] * 20
                    + ["", None]
                ),
            }
        )
    single_line_reports = [
        (date(2023, 3, 1), "phone\tup\tdown\ttotal"),
        (date(2023, 9, 1), f"{BOM}130\t99000000000\t1"),
    ]
    return rows + [
        {
            "report_line_id": -1 - i,
            "report_month": month,
            "file_path": "main.txt",
            "line": line,
        }
        for i, (month, line) in enumerate(single_line_reports)
    ]


def _generate_flow_record(rng: random.Random, flow_id: int) -> dict:
    def choose_or_null(*values):
        return None if rng.random() < 0.05 else rng.choice(values)

    # Use a coarse time grid around a few midnights so that timestamps often hit exact gaps and boundaries.
    minutes = rng.choice(
        [5 * rng.randrange(-24, 24), 30 * rng.randrange(-24, 24), rng.randrange(-2, 3)]
    )
    event_time = START + timedelta(
        days=rng.choice([0, 1, 1, 1, 2, 5, 7, 8, 15, 22, 36, 43]), minutes=minutes
    )
    arrival_lag = timedelta(
        minutes=rng.choice([0] * 8 + [-90, 10, 15, 60, 150, 180, 3 * 1440, 30 * 1440])
    )
    near_epoch_time = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
        minutes=minutes
    )
    jitter = timedelta(microseconds=rng.choice([0] * 6 + [1, -1, 1500]))
    host = rng.choice(["a.example", "b.example", f"rare{rng.randrange(40)}.example"])
    return {
        "flow_id": flow_id,
        "started_at": choose_or_null(*[event_time + jitter] * 30, near_epoch_time),
        "phone": choose_or_null(*[_generate_phone(rng)] * 30, "tab\tand\nline\rends"),
        "access_point": choose_or_null(
            "m1:net",
            "m2:net",
            "m3:NET",
            "m4:a:b",
            "m5:",
            "bare",
            "",
            f"m{rng.randrange(9, 60)}:x",
        ),
        "ip": choose_or_null("10.0.0.1", "10.0.0.1", "10.0.0.2", ""),
        "host": choose_or_null(
            *[host] * 6,
            host.upper() + "/Path",
            "/path",
            "",
            " a.example",
            "É.example",
            "é.example",
        ),
        "category": (
            ""
            if "rare" in host and rng.random() < 0.95
            else choose_or_null("news", "news ", "News", "视频", "")
        ),
        "up_packets": choose_or_null(0, 1, 5, 900),
        "down_packets": choose_or_null(0, 2, 7, 4_000_000_000),
        "up_flow": choose_or_null(0, 10, 10, 500, -20, 2_000_000, -2_000_000),
        "down_flow": choose_or_null(
            *[0, 10, 10, 700, -20, 4_000_000, -4_000_000] * 20, 6_000_000_000
        ),
        "status": choose_or_null(200, 200, 200, 399, 400, 404, 503),
        "received_at": event_time + arrival_lag,
    }


def _generate_flow_records(rng: random.Random) -> list[dict]:
    rows = [
        _generate_flow_record(rng, i * rng.choice([1, -1, 10**9]))
        for i in range(1, 2500)
    ]
    resent_rows = [
        _generate_flow_record(rng, row["flow_id"]) for row in rng.choices(rows, k=250)
    ]
    versions = list(
        {
            (row["flow_id"], row["received_at"]): row for row in rows + resent_rows
        }.values()
    )
    rows = versions + rng.choices(versions, k=100) + [versions[0]] * 50
    rng.shuffle(rows)
    return rows


def _generate_number_blocks(rng: random.Random) -> list[dict]:
    return [
        {
            "block_id": i,
            "prefix": rng.choice(
                [
                    "1",
                    "13",
                    "130",
                    "1300000",
                    "137",
                    "1370000000000",
                    "15",
                    "+86",
                    "unknown",
                ]
            ),
            "valid_from": rng.choice(
                [
                    date(2020, 1, 1),
                    date(2024, 2, 29),
                    date(2024, 3, 7),
                    date(2030, 1, 1),
                ]
            ),
            "carrier": rng.choice(["North", "north", "(none)"]),
            "area": rng.choice(
                ["Île/Coast", "Upper Vale", "", "(none)", "谷" * 70, None]
            ),
        }
        for i in range(40)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    builders = (
        _generate_flow_records,
        _generate_log_lines,
        _generate_log_files,
        _generate_totals_lines,
        _generate_number_blocks,
    )
    return {name: build(rng) for name, build in zip(SCHEMAS, builders)}


def write(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all archive tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
