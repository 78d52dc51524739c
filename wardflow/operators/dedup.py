"""Deduplicate rows by key or by content."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.keys import fingerprint, fast_hash, quoted, short_fingerprint
from wardflow.operators.places import (
    POSITION_COLUMNS,
    build_position_bitmaps,
    flagged,
    filter_by_position,
    with_row_position_if_large,
)

# With ten billion distinct keys, about 1% collide. A collision only costs computing a fingerprint for those rows.
_HASH_BITS = 40


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Null keys compare equal.

    Spark applies the one-row limit both before and after the shuffle, so a hot key shuffles one row
    per task. The leading hash resolves nearly every sort comparison on a single integer.
    """
    key_sql = ", ".join(map(quoted, key))
    order_sql = ", ".join(f"{quoted(name)} DESC" for name in order_by)
    row_number_sql = f"row_number() OVER (PARTITION BY xxhash64({key_sql}), {key_sql} ORDER BY {order_sql})"
    return (
        rows.selectExpr("*", f"{row_number_sql} AS _age")
        .filter("_age = 1")
        .drop("_age")
    )


def get_latest_per_key_wide(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, like ``get_latest_per_key`` but optimized for wide rows.

    For large Parquet inputs, the latest rows are selected eagerly: a short hash proves most keys
    unique, and only the remaining rows are compared by key fingerprint. The result is then a
    filtered scan, so the full rows are neither sorted nor shuffled.
    """
    positioned_df = with_row_position_if_large(rows)
    if positioned_df is None:
        return get_latest_per_key(rows, key, order_by)
    unique_bitmaps = _build_unique_key_bitmaps(positioned_df, key)
    candidates_df = (
        flagged(positioned_df, unique_bitmaps, "_alone")
        .filter("NOT _alone")
        .withColumn("_key", short_fingerprint(key))
    )
    return filter_by_position(
        positioned_df,
        get_latest_per_key(candidates_df, ["_key"], order_by),
        besides=unique_bitmaps,
    )


def prepare_distinct_count(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a prepared DataFrame and an aggregate for the distinct count of ``columns`` under any grouping of it.

    Nulls compare equal. For large Parquet inputs, only rows that share a short hash are compared by fingerprint.
    """
    positioned_df = with_row_position_if_large(rows)
    if positioned_df is None:
        return rows, F.count_distinct(fingerprint(columns))
    flagged_df = flagged(
        positioned_df, _build_unique_key_bitmaps(positioned_df, columns), "_alone"
    ).drop(*POSITION_COLUMNS)
    return flagged_df, F.count_if("_alone") + F.count_distinct(
        F.when(~F.col("_alone"), fingerprint(columns))
    )


def collapse_duplicates(
    rows: DataFrame,
    dedup_columns: Sequence[str],
    order_by: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per distinct combination of ``dedup_columns``.

    Each row has the ``order_by`` and ``keep`` columns of the latest duplicate, the number of ``copies``,
    and ``first_seen``, the minimum of the first ``order_by`` column.
    """
    grouped_df = rows.groupBy(fingerprint(dedup_columns)).agg(
        F.max(F.struct(*order_by, *keep)).alias("newest"),
        F.count("*").alias("copies"),
        F.min(order_by[0]).alias("first_seen"),
    )
    return grouped_df.select("newest.*", "copies", "first_seen")


def _build_unique_key_bitmaps(
    positioned_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build position bitmaps of the rows whose key hash is unique, which guarantees that the key is unique."""
    grouped_by_hash = positioned_df.groupBy(
        F.shiftleft(fast_hash(key), 64 - _HASH_BITS)
    )
    counts_df = grouped_by_hash.agg(
        F.min("_bit").alias("_bit"),
        F.min("_block").alias("_block"),
        F.count("*").alias("rows"),
    )
    return build_position_bitmaps(counts_df.filter("rows = 1"))
