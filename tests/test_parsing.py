"""Tests for line parsers and column functions. The malformed lines are synthetic."""

from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellmeter.functions import flows, phones, text, times
from cellmeter.operators.parsing import parse_log, parse_routed_log, parse_totals
from tests import brute_force
from tests.odd_tables import BOM, UNICODE_LINE_SEPARATOR
from tests.support import create_df


def parse_by_line(spark, parse, lines):
    """Map each line to its parsed record or rejection reason. Input lines use | in place of tabs."""
    rows = parse(
        create_df(
            spark,
            "log_lines",
            [{"line": line and line.replace("|", "\t")} for line in lines],
        )
    ).collect()
    return {
        line: row.reason or (row.phone, row.up_flow, row.down_flow)
        for line, row in zip(lines, rows)
    }


def evaluate_expression(spark, schema: str, expression, values):
    rows = (
        spark.createDataFrame([(value,) for value in values], schema)
        .select(expression)
        .collect()
    )
    return {value: result for value, (result,) in zip(values, rows)}


def test_parse_log_returns_record_or_rejection_reason(spark):
    cases = {
        "1|130|10|20|200": ("130", 10, 20),
        "1|130|x|10|20|200||": ("130", 10, 20),
        "1|130|ap|ip|h|c|3|4|10|20|": ("130", 4, 10),
        f"1|130|10|20|{UNICODE_LINE_SEPARATOR}": ("130", 10, 20),
        "1||10|20|200": ("", 10, 20),
        "1| 130|10|20|200": (" 130", 10, 20),
        "1|130|+5|-7|200": ("130", 5, -7),
        "1|130|007|0|500": ("130", 7, 0),
        "1|130|9223372036854775807|-9223372036854775808|200": (
            "130",
            2**63 - 1,
            -(2**63),
        ),
        None: "short",
        "": "short",
        "||||||": "short",
        "1|130|10|20": "short",
        "1|130|10|20||": "short",
        "1|130| 5|7|200": "bad_up",
        "1|130|1.5|7|200": "bad_up",
        "1|130||7|200": "bad_up",
        "1|130|１２|0|200": "bad_up",
        "1|130|9223372036854775808|0|200": "bad_up",
        "id|phone|up|down|status": "bad_up",
        f"1|130|5|7{UNICODE_LINE_SEPARATOR}|200": "bad_down",
    }
    assert parse_by_line(spark, parse_log, cases) == cases


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(f"||||0011+- .a{UNICODE_LINE_SEPARATOR}", max_size=16),
        min_size=100,
        max_size=200,
    )
)
def test_parse_log_matches_python_reference_on_arbitrary_lines(spark, lines):
    assert parse_by_line(spark, parse_log, lines) == {
        line: brute_force.record(line.replace("|", "\t")) for line in lines
    }


def test_parse_routed_log_validates_numeric_fields_before_prefix(spark):
    cases = {
        "1|130|1|2|200": ("130", 1, 2),
        "1|13|1|2|200": "bad_prefix",
        "1|13|x|2|200": "bad_up",
        "1|13": "short",
    }
    assert parse_by_line(spark, parse_routed_log, cases) == cases


def test_parse_totals_returns_record_or_rejection_reason(spark):
    cases = {
        "130|1|2|999": ("130", 1, 2),
        "130|1|2": ("130", 1, 2),
        "|1|2|3|extra": ("", 1, 2),
        "130|1": "short",
        "": "short",
        None: "short",
        "130||2": "bad_up",
        "130|1|": "bad_down",
    }
    assert parse_by_line(spark, parse_totals, cases) == cases


def test_prefix_buckets(spark):
    phones_by_bucket = {
        0: ["130", "1399"],
        1: ["150", "159x"],
        2: ["180", "189"],
        3: ["129", "140", "149", "160", "179", "190", "013", "+86130", "-13"],
        None: ["abc", " 130", "13 ", "13", "", "１３０", None],
    }
    cases = {
        phone: bucket
        for bucket, bucket_phones in phones_by_bucket.items()
        for phone in bucket_phones
    }
    assert (
        evaluate_expression(
            spark, "phone string", phones.prefix_bucket(F.col("phone")), cases
        )
        == cases
    )


def test_clean_phone(spark):
    cases = {
        '"+86 130-１"': "1301",
        "00860086": "0086",
        "86130": "86130",
        "+86": "+86",
        "un known": "un known",
        "": "",
    }
    assert (
        evaluate_expression(
            spark, "phone string", phones.clean_phone(F.col("phone")), cases
        )
        == cases
    )


def test_extracts_site_and_network(spark):
    sites = {
        "WWW.É.example/A/b": "www.É.example",
        " a ": " a ",
        "/path": "",
        None: None,
    }
    assert evaluate_expression(spark, "host string", flows.site(), sites) == sites
    networks = {"mac:Net:5G": "Net:5G", "mac:": None, "mac": None, ":net": "net"}
    assert (
        evaluate_expression(spark, "access_point string", flows.network(), networks)
        == networks
    )


def test_escaped_fields_contain_no_delimiters_and_round_trip(spark):
    values = ["a\tb\r\nc", "%09+%", BOM + "补", ""]
    escaped = text.escape_field(F.col("value"))
    assert not set(
        "".join(evaluate_expression(spark, "value string", escaped, values).values())
    ) & set("\t\r\n" + BOM)
    assert evaluate_expression(
        spark, "value string", text.unescape_field(escaped), values
    ) == dict(zip(values, values))


def test_days_and_milliseconds_are_floored_before_and_after_epoch(spark):
    days = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc): date(1969, 12, 31),
        datetime(2024, 3, 1, tzinfo=timezone.utc): date(2024, 3, 1),
    }
    assert evaluate_expression(spark, "at timestamp", times.utc_day("at"), days) == days
    millis = {-1001: -2, -1: -1, 0: 0, 1999: 1}
    assert (
        evaluate_expression(
            spark, "micros long", times.floor_millis(F.col("micros")), millis
        )
        == millis
    )


@pytest.mark.parametrize("parse", [parse_log, parse_totals])
def test_filters_do_not_duplicate_split_in_optimized_plan(spark, tmp_path, parse):
    lines_df = spark.read.schema("line string").parquet(str(tmp_path))
    filtered_df = parse(lines_df).filter(
        "reason IS NULL AND phone <> '' AND up_flow > down_flow"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("split(")
        == 1
    )
