"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.joins import join_lookup

# Histogram buckets per unit of natural logarithm: values in one bucket are within 0.4% of each other.
_BAND_DENSITY = 256


def exact_percentile(
    df: DataFrame, group_cols: Sequence[str], column: str, percent: int
) -> DataFrame:
    """Compute the smallest value per group with at least ``percent`` percent of the values at or below it.

    Returns the group columns, ``percentile`` and ``group_rows``. Values must be positive. A log-scale
    histogram locates the bucket containing the percentile, and only that bucket's distinct values are sorted.
    ``df`` is scanned twice, so pass a stored table or a DataFrame materialized with ``pin``.
    """
    bucketed_df = df.select(
        *group_cols, column, F.floor(F.log(column) * _BAND_DENSITY).alias("_band")
    )
    group_window = Window.partitionBy(*group_cols)
    threshold = F.col("group_rows") * percent

    histogram_df = bucketed_df.groupBy(*group_cols, "_band").agg(
        F.count("*").alias("_rows")
    )
    target_bucket_df = histogram_df.withColumns(
        {
            "group_rows": F.sum("_rows").over(group_window),
            "_below": F.sum("_rows").over(group_window.orderBy("_band"))
            - F.col("_rows"),
        }
    ).filter(
        (F.col("_below") * 100 < threshold)
        & ((F.col("_below") + F.col("_rows")) * 100 >= threshold)
    )

    candidates_df = join_lookup(
        bucketed_df, target_bucket_df.drop("_rows"), [*group_cols, "_band"], "inner"
    )
    return (
        candidates_df.groupBy(*group_cols, "group_rows", "_below", column)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_reached",
            F.col("_below") + F.sum("_rows").over(group_window.orderBy(column)),
        )
        .filter(F.col("_reached") * 100 >= threshold)
        .groupBy(*group_cols, "group_rows")
        .agg(F.min(column).alias("percentile"))
    )
