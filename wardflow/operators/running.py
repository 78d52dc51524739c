"""Running totals over groups that are too large for one task."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.joins import prepare_lookup, join_on

SLICE_ROWS_SETTING = "spark.wardflow.minSliceRows"
DEFAULT_SLICE_ROWS = 20_000

# Approximate number of wide rows a task can sort without spilling.
_MAX_SLICE_ROWS = 500_000
_MAX_RANGES = 4096


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    exprs: Mapping[str, Column],
    cluster_by: Sequence[str] = (),
    attach: DataFrame | None = None,
    compact_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add a cumulative sum per group for each named expression in ``exprs``.

    Rows are ordered ascending, nulls first. The last of ``order_cols`` must be unique, non-null and
    numeric. Null values count as zero. ``df`` is scanned several times, so pass a stored table or a
    DataFrame materialized with ``pin``.

    A plain window would sort each group in one task. Instead, groups are split into sections by the leading
    order columns and, if any is still too large, into slices by quantile ranges of the last one. Each slice
    gets one offset row holding the totals of the preceding slices, so it can be summed independently.

    The data is shuffled once. Three optional arguments apply to that shuffle:

    cluster_by: columns, constant within a section, to repartition by for a partitioned write.
    attach: one row per section, whose non-key columns are added to the section's rows. They are
        propagated through the offset rows, avoiding a join on ``df`` that a large section would skew.
    compact_fn: reduces row size for the shuffle only. Must preserve all columns named or summed here.
    """
    *leading_cols, unique_col = order_cols
    section_key = [*group_cols, *leading_cols]
    cluster_key = list(cluster_by or section_key)
    slice_key = list(dict.fromkeys([*cluster_by, *section_key, "_range"]))
    num_ranges, split_counts_df, num_tasks = _plan_range_splits(df, cluster_key)
    sliced_df = df.withColumn("_range", _range_bucket_index(df, unique_col, num_ranges))

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*leading_cols, "_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals_df = sliced_df.groupBy(*slice_key).agg(
        *[F.sum(expr).alias(name) for name, expr in exprs.items()]
    )
    preceding_totals = F.struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in exprs]
    )
    offsets_df = slice_totals_df.select(*slice_key, preceding_totals.alias("_carried"))

    # Compute derived columns after the shuffle to reduce shuffle size.
    summands = {
        name: F.when(F.isnull("_carried"), expr).otherwise(F.col("_carried")[name])
        for name, expr in exprs.items()
    }
    section_hash = F.xxhash64(F.lit(0), *section_key)

    slice_window = Window.partitionBy(
        *dict.fromkeys([*cluster_by, "_hash", "_piece", *slice_key])
    ).orderBy(unique_col)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_exprs = {
        name: F.zeroifnull(F.sum(name).over(running_window)) for name in exprs
    }
    if attach is not None:
        packed_df = attach.select(
            *section_key,
            F.struct(*attach.drop(*section_key).columns).alias("_attached"),
        )
        offsets_df = join_on(offsets_df, packed_df, section_key, "left")
        window_exprs["_attached"] = F.first("_attached").over(running_window)

    union_df = (compact_fn(sliced_df) if compact_fn else sliced_df).unionByName(
        offsets_df, allowMissingColumns=True
    )
    union_df = (
        union_df.withColumn("_pieces", F.lit(1))
        if split_counts_df is None
        else _join_split_counts(union_df, split_counts_df, cluster_key)
    )
    result_df = (
        union_df.withColumn(
            "_piece",
            (F.pmod(section_hash, "_pieces") + F.col("_range")) % F.col("_pieces"),
        )
        .drop("_pieces")
        .repartition(*([num_tasks] if num_tasks else []), *cluster_key, "_piece")
        .withColumns({"_hash": section_hash, **summands})
        .withColumns(window_exprs)
        .filter(F.col(unique_col).isNotNull())
        .drop("_range", "_hash", "_piece", "_carried")
    )
    return (
        result_df
        if attach is None
        else result_df.select("*", "_attached.*").drop("_attached")
    )


def _plan_range_splits(
    df: DataFrame, cluster_key: Sequence[str]
) -> tuple[int, DataFrame | None, int | None]:
    """Plan splits that keep the row count per task balanced and bounded.

    Returns the number of ranges, the ``_pieces`` split count per cluster (None if no cluster is split), and
    the number of tasks (None if the session's shuffle partitions suffice). Each cluster's split count
    depends on its own size, because every split becomes an output file.
    """
    sizes_df = df.groupBy(*cluster_key).count()
    total_rows, max_cluster_rows = sizes_df.selectExpr(
        "coalesce(sum(count), 1)", "coalesce(max(count), 1)"
    ).first()
    get_conf = df.sparkSession.conf.get
    shuffle_partitions = int(get_conf("spark.sql.shuffle.partitions"))
    parallelism = min(
        shuffle_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    target_rows = min(_MAX_SLICE_ROWS, total_rows // (2 * parallelism))
    row_limit = max(
        target_rows, int(get_conf(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    )
    required_tasks = 2 * total_rows // _MAX_SLICE_ROWS
    num_tasks = required_tasks if required_tasks > shuffle_partitions else None
    if max_cluster_rows <= row_limit:
        return 1, None, num_tasks
    split_counts_df = prepare_lookup(
        sizes_df.select(
            *cluster_key, F.ceil(F.col("count") / row_limit).alias("_pieces")
        )
    )
    return (
        min(_MAX_RANGES, math.ceil(total_rows / row_limit)),
        split_counts_df,
        num_tasks,
    )


def _join_split_counts(
    df: DataFrame, split_counts_df: DataFrame, cluster_key: Sequence[str]
) -> DataFrame:
    return (
        join_on(df, split_counts_df, cluster_key, "left")
        if cluster_key
        else df.crossJoin(split_counts_df)
    )


def _range_bucket_index(df: DataFrame, column: str, num_ranges: int) -> Column:
    """Return each value's approximate quantile bucket index, using binary search over the bucket bounds."""
    if num_ranges == 1:
        return F.lit(0)
    bounds = df.approxQuantile(
        column,
        [index / num_ranges for index in range(1, num_ranges)],
        0.25 / num_ranges,
    )
    bounds_array = F.expr(
        f"array({', '.join(f'{bound!r}D' for bound in sorted(bounds))})"
    )
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def advance_index(acc: Column, step: Column) -> Column:
        return F.when(
            F.col(column) >= F.get(bounds_array, acc + step - 1), acc + step
        ).otherwise(acc)

    return F.aggregate(F.lit(steps), F.lit(0), advance_index)
