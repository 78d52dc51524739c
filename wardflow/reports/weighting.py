"""Weighted aggregates over ``aggregate_cohort_cells`` output that match dashboard aggregates over Gold rows.

Cohort measures are denormalised onto every Gold row, so a dashboard's SUM or AVG counts a cohort once
per encounter. Each cell aggregates multiple rows and is therefore weighted by its row count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.arithmetic import Amount, safe_divide


def row_count(condition: Column | None = None) -> Column:
    """Count the underlying Gold rows, optionally only for cells matching ``condition``."""
    encounters = (
        F.col("encounters")
        if condition is None
        else F.when(condition, F.col("encounters"))
    )
    return F.coalesce(F.sum(encounters), F.lit(0))


def row_weighted_count(count_measure: str) -> Column:
    """Sum a count measure, weighted by Gold row count."""
    return F.sum(F.col(count_measure) * F.col("encounters"))


def row_weighted_amount(measure: str) -> Amount:
    """Sum an amount or rate, weighted by Gold row count. The result is null if there are no rows."""
    return Amount.of(measure).times(F.col("encounters")).summed()


def row_weighted_sum(measure: str) -> Column:
    return row_weighted_amount(measure).as_double()


def row_weighted_mean(measure: str) -> Column:
    """Average a measure, weighted by Gold row count. The result is null if there are no rows."""
    return safe_divide(row_weighted_sum(measure), row_count())
