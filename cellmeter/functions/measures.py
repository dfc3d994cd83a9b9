"""Aggregates and integer arithmetic shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def totals(*col_names: str) -> list[Column]:
    """Return `sum_or_zero` of each column, aliased to the original column name."""
    return [sum_or_zero(col_name).alias(col_name) for col_name in col_names]


def max_by_weight(candidate: Column, weight: Column) -> Column:
    """Return the non-null candidate with the highest integer weight, breaking ties by the smallest candidate."""
    # Bitwise NOT reverses the order of integers and, unlike negation, cannot overflow.
    sort_key = F.struct(
        F.bitwise_not(weight).alias("rank"), candidate.alias("candidate")
    )
    return F.min(F.when(candidate.isNotNull(), sort_key))["candidate"]


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact ceiling division of positive integers."""
    return int_div(dividend + divisor - 1, divisor)
