"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cellmeter.queries.sql import load_definitions, with_shared_views
from tests.odd_tables import SCHEMAS

MONDAY = datetime(2024, 2, 5, tzinfo=timezone.utc)


def timestamp_at(**offset) -> datetime:
    """Return the timestamp at the given offset from `MONDAY` (midnight UTC)."""
    return MONDAY + timedelta(**offset)


def make_log_line(phone, up_flow, down_flow, status="200") -> str:
    return "\t".join(
        map(
            str,
            [
                "1707091200000",
                phone,
                "ap:net",
                "ip",
                "host",
                "news",
                1,
                2,
                up_flow,
                down_flow,
                status,
            ],
        )
    )


def create_df(spark, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an archive table's schema. Omitted columns are null."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def flows(spark, *rows: dict) -> DataFrame:
    """Create flow records. By default, `flow_id` is unique and `received_at` is `started_at` (or `MONDAY`)."""
    defaults = [
        {"flow_id": i, "received_at": row.get("started_at") or MONDAY}
        for i, row in enumerate(rows)
    ]
    return create_df(
        spark, "flow_records", [default | row for default, row in zip(defaults, rows)]
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def query_with_shared_views(
    connection: duckdb.DuckDBPyConnection, select_sql: str
) -> list[tuple]:
    return connection.sql(with_shared_views(select_sql)).fetchall()


def _to_arrow_table(result) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else pa.table(result)
    timestamp_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(timestamp_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def collect_rows(result) -> list[tuple]:
    """Collect a Spark or DuckDB result as tuples, with timestamps in UTC."""
    if isinstance(result, list):
        return [tuple(row) for row in result]
    return list(
        zip(*[column.to_pylist() for column in _to_arrow_table(result).columns])
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Compare rows as multisets. Floats may differ by a relative `tolerance`; other values must be equal."""

    def mask_floats(row):
        return tuple(float if isinstance(value, float) else value for value in row)

    actual, expected = collect_rows(actual), collect_rows(expected)
    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    surplus = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not surplus and not missing, f"surplus {surplus}, missing {missing}"
    sorted_results = [
        sorted(rows, key=lambda row: repr(mask_floats(row)))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_results):
        for actual_value, expected_value in zip(actual_row, expected_row):
            if isinstance(actual_value, float):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=tolerance, abs_tol=1e-12
                ), (actual_row, expected_row)


def assert_same_table(actual, expected) -> None:
    """Compare column names and types as well as rows."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert actual.schema == expected.schema
    assert_same_rows(actual, expected)


def assert_matches_sql(actual: DataFrame, query_name: str, data_dir: str) -> None:
    """Compare `actual` with the result of the named query's reference SQL, on the columns the SQL returns."""
    with connect(data_dir) as connection:
        expected = connection.sql(load_definitions()[query_name])
        assert_same_table(actual.select(*expected.columns), expected)


@contextmanager
def rewritten_parts(store, table) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the partitions of `table` changed inside the block."""
    folders_before = store.folders(table)
    changed_partitions = []
    yield changed_partitions
    changed_partitions += [
        partition
        for partition, folders in store.folders(table).items()
        if folders != folders_before.get(partition)
    ]


def write_files(folder: Path, files: dict[str, bytes | str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_output_lines(folder) -> list[str]:
    """Read the lines of a text output's part files in filename order, without using Spark."""
    return (
        b"".join(path.read_bytes() for path in sorted(Path(folder).glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def read_file_contents(folder) -> dict[str, bytes]:
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
