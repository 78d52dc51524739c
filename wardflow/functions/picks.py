"""Aggregates that return the first or last non-null value of a group without sorting the group."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_ranking_struct(value: Column, order_by: Sequence[Column | str]) -> Column:
    """Build a struct of the sort keys followed by ``value``. It is null if ``value`` is, so min and max skip it."""
    return F.when(value.isNotNull(), F.struct(*order_by, value.alias("value")))


def count_distinct_codes(column: str) -> Column:
    """Count a group's distinct non-null values in a low-cardinality column, such as facility or diagnosis codes.

    Each task shuffles one set per group. ``count_distinct`` would shuffle all other aggregates once per
    distinct value, and two such counts would sort three copies of every row.
    """
    return F.size(F.collect_set(column)).cast("bigint")


def first_non_null(value: Column, order_by: Sequence[Column | str]) -> Column:
    """Return the first non-null value when ordered by ``order_by``. Ties go to the smallest value."""
    return F.min(make_ranking_struct(value, order_by))["value"]


def last_non_null(value: Column, order_by: Sequence[Column | str]) -> Column:
    """Return the last non-null value when ordered by ``order_by``. Ties go to the largest value."""
    return F.max(make_ranking_struct(value, order_by))["value"]
