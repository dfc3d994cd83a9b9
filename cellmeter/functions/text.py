"""Parsing and escaping helpers for tab-separated text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
FULL_WIDTH_DIGITS = "０１２３４５６７８９"

# `monotonically_increasing_id` stores the row number in this many low bits, with the partition ID above them.
_ROW_NUMBER_BITS = 33
# Percent encodings for characters that are unsafe in a tab-separated field.
_ESCAPES = {
    "%": "%25",
    TAB: "%09",
    "\n": "%0A",
    "\r": "%0D",
    BYTE_ORDER_MARK: "%EF%BB%BF",
}


def parse_long(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, returning null for any other input.

    A cast alone is not enough, since it accepts surrounding whitespace.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def parse_long_lenient(text: Column) -> Column:
    """Like `parse_long`, but also accept full-width digits, surrounding spaces and an all-zero fractional part."""
    normalized = F.trim(F.translate(text, FULL_WIDTH_DIGITS, string.digits))
    return parse_long(F.regexp_replace(normalized, r"\.0*\z", ""))


def parse_digits(text: Column, width: int) -> Column:
    """Parse exactly `width` ASCII digits as an integer, returning null for any other input."""
    return F.when(text.rlike(rf"\A[0-9]{{{width}}}\z"), text.try_cast("long"))


def split_tab_fields(line: Column) -> Column:
    """Split on tabs, keeping leading and inner empty fields and dropping trailing ones."""
    # The regex scans the whole line, so only run it on the few lines that end with a tab.
    trimmed = F.when(
        line.endswith(TAB), F.regexp_replace(line, r"(?<!\t)\t+\z", "")
    ).otherwise(line)
    return F.when(trimmed == "", F.array()).otherwise(F.split(trimmed, TAB))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte order mark (U+FEFF)."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def escape_byte_order_mark(text: Column) -> Column:
    """Double a leading U+FEFF in text written at the start of a file, since readers strip the first one."""
    return F.when(
        text.startswith(BYTE_ORDER_MARK), F.concat(F.lit(BYTE_ORDER_MARK), text)
    ).otherwise(text)


def is_first_row_in_partition() -> Column:
    """Return true for the first row of each partition."""
    return F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), _ROW_NUMBER_BITS
    )


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def safe_folder_name(text: Column) -> Column:
    """Build a safe directory name from any string: a readable ASCII slug plus a hash to avoid collisions."""
    slug = F.substring(F.regexp_replace(text, "[^A-Za-z0-9]+", "-"), 1, 64)
    return F.concat_ws("-", slug, F.substring(F.sha2(text, 256), 1, 16))


def escape_field(text: Column) -> Column:
    """Percent-encode characters that are unsafe in a tab-separated field. Reversed by `unescape_field`."""
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def unescape_field(text: Column) -> Column:
    """Decode percent escapes, leaving plus signs unchanged."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
