"""Write totals reports as tab-separated text (phone, up, down, total) with no header, quoting or trimming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.text import (
    TAB,
    escape_byte_order_mark,
    is_first_row_in_partition,
)
from cellmeter.operators.totals import phone_order
from cellmeter.storage import NO_SUCCESS_MARKER_OPTIONS

# Part file numbers are padded to five digits, so beyond this limit name order no longer matches row order.
MAX_ORDERED_PARTS = 100_000


def write_ordered_lines(
    df: DataFrame,
    path: str,
    fields: Sequence[Column | str],
    order: Sequence[Column | str],
    *,
    split_by: str | None = None,
    opens_section: Column | bool = False,
    single_file: bool = False,
) -> None:
    """Write tab-separated lines that are globally sorted by `order` when the files are read in name order.

    `split_by` partitions the output into one `name=value` folder per column value. Rows are
    range-partitioned on the full sort key, so a skewed value is spread across many tasks. `single_file`
    trades that parallelism for one file per folder, for consumers that require it.

    Text readers strip a U+FEFF (BOM) at the start of a file, so a first line starting with one gets an extra BOM.
    If such a line can be the first for its `split_by` value, `opens_section` must flag those first rows.
    """
    partition_cols = [split_by] if split_by else []
    sort_keys = [*partition_cols, *order]
    if single_file:
        partitioned_df = df.repartition(split_by or 1)
    elif (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > MAX_ORDERED_PARTS
    ):
        partitioned_df = df.repartitionByRange(MAX_ORDERED_PARTS, *sort_keys)
    else:
        partitioned_df = df.repartitionByRange(*sort_keys)
    line = F.concat_ws(TAB, *fields)
    escaped_line = F.when(
        is_first_row_in_partition() | opens_section, escape_byte_order_mark(line)
    ).otherwise(line)
    lines_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        *partition_cols, escaped_line.alias("line")
    )
    lines_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
        *partition_cols
    ).text(path)


def write_totals(
    totals: DataFrame,
    path: str,
    order: Sequence[Column] | None = None,
    *,
    split_by: str | None = None,
    opens_section: Column | bool = False,
    single_file: bool = False,
    phone_text: Column | str = "phone",
) -> None:
    """Write a totals report to a new folder, sorted by phone unless `order` is given."""
    fields = [phone_text, "up_flow", "down_flow", "total_flow"]
    layout = {
        "split_by": split_by,
        "opens_section": opens_section,
        "single_file": single_file,
    }
    write_ordered_lines(totals, path, fields, order or phone_order(), **layout)
