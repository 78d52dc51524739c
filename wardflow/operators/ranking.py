"""Ranking and share-of-total helpers. Inputs must already be aggregated to one row per label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, measure_col: str, label_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` by descending measure. Ties are broken by label, nulls last."""
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        *_ranking_order(measure_col, label_col)
    )
    return df.withColumn("position", F.row_number().over(rank_window))


def get_top_n(
    df: DataFrame,
    n: int,
    measure_col: str,
    label_col: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows per group, as ranked by ``with_rank``. Each task emits only its local top rows."""
    if not partition_cols:
        return with_rank(
            df.orderBy(*_ranking_order(measure_col, label_col)).limit(n),
            measure_col,
            label_col,
        )
    return with_rank(df, measure_col, label_col, partition_cols).filter(
        F.col("position") <= n
    )


def window_total(measure_col: str, partition_cols: Sequence[str] = ()) -> Column:
    """Sum a measure over its window partition, for use as the denominator of a share."""
    return F.sum(measure_col).over(Window.partitionBy(*partition_cols))


def _ranking_order(measure_col: str, label_col: str) -> list[Column]:
    return [F.desc(measure_col), F.asc_nulls_last(label_col)]
