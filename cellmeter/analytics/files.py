"""File-level reports for a landing area, and lineage from metrics back to their source lines.

`file_key` names the column that identifies a file: `file_path` on storage, `file_id` in the archive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.groups import with_group_aggregates
from cellmeter.operators.parsing import extract_records, is_accepted, parse_log
from cellmeter.operators.ranking import top_rows
from cellmeter.operators.totals import total_desc_order
from cellmeter.sources import landing
from cellmeter.storage import materialize


def file_inventory(files: DataFrame, file_key: str = "file_path") -> DataFrame:
    """List every file with its codec, state, sizes and line count. Corrupt files are reported without raising."""
    summaries = landing.inspect_files(files)
    return summaries.select(
        file_key, "codec", "file_state", "stored_bytes", "plain_bytes", "line_count"
    )


def duplicate_files(files: DataFrame, file_key: str = "file_path") -> DataFrame:
    """Find files with identical decompressed content; `original_id` identifies the earliest in each group."""
    content_keys = ["digest", "plain_bytes"]
    non_empty_files = landing.inspect_files(files).filter(F.col("plain_bytes") > 0)
    digests = materialize(
        non_empty_files.select(file_key, "modified_at", *content_keys)
    )
    earliest_file = F.min(F.struct("modified_at", file_key))[file_key]
    grouped = with_group_aggregates(
        digests,
        content_keys,
        file_key,
        original_id=earliest_file,
        group_size=F.count("*"),
    )
    return grouped.filter(F.col("group_size") > 1).select(
        file_key, "original_id", "group_size", "plain_bytes"
    )


def rejected_lines(located_lines: DataFrame, file_key: str = "file_path") -> DataFrame:
    """Return the location and reason for every line that the reports skip or reject."""
    parsed = parse_log(located_lines)
    return parsed.filter(~is_accepted()).select(
        file_key, "byte_offset", "line_id", "reason"
    )


def top_phone_evidence(
    located_lines: DataFrame,
    file_key: str = "file_path",
    phones: int = 100,
    lines_each: int = 3,
) -> DataFrame:
    """For the top phones by total traffic, return the file and byte offset of their highest-traffic lines."""
    line_flow = (F.col("up_flow") + F.col("down_flow")).alias("line_flow")
    parsed = extract_records(located_lines)
    records = materialize(parsed.select("phone", file_key, "byte_offset", line_flow))
    sorted_totals = F.sort_array(
        F.collect_list(F.struct(F.bitwise_not("total_flow"), "phone", "total_flow"))
    )
    top_phones = (
        records.groupBy("phone")
        .agg(F.sum("line_flow").alias("total_flow"))
        .orderBy(*total_desc_order())
        .limit(phones)
        .select(F.posexplode(sorted_totals).alias("place", "leader"))
        .select(
            (F.col("place") + 1).alias("phone_rank"),
            "leader.phone",
            "leader.total_flow",
        )
    )
    top_phone_lines = records.join(F.broadcast(top_phones), "phone")
    sort_order = [F.desc("line_flow"), file_key, "byte_offset"]
    return top_rows(
        top_phone_lines, ["phone_rank"], sort_order, lines_each, "line_rank"
    ).select(
        "phone_rank",
        "phone",
        "total_flow",
        "line_rank",
        file_key,
        "byte_offset",
        "line_flow",
    )
