"""Derived columns and predicates for flow records."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmeter.functions.text import null_if_empty


def flow_bytes() -> Column:
    """Return the sum of upload and download bytes, treating nulls as 0."""
    return F.coalesce("up_flow", F.lit(0)) + F.coalesce("down_flow", F.lit(0))


def all_not_null(*col_names: str) -> Column:
    """Return true if none of the columns is null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    condition = F.lit(True)
    for col_name in col_names:
        condition &= F.col(col_name).isNotNull()
    return condition


def has_site() -> Column:
    """Return true if `site` is neither null nor empty."""
    return (F.col("host") != "") & ~F.col("host").startswith("/")


def site() -> Column:
    """Return the host up to its first slash, with ASCII letters lowercased."""
    hostname = F.substring_index("host", "/", 1)
    lowercased = F.translate(hostname, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(hostname.rlike("[A-Z]"), lowercased).otherwise(hostname)


def network() -> Column:
    """Return the part of the access point after its first colon, or null if it is missing or empty."""
    return null_if_empty(F.get(F.split("access_point", ":", 2), 1))


def is_error() -> Column:
    """Return true for a failed request, or null if the status is null."""
    return F.col("status") >= 400
