"""Null-safe joins, and lookups that are broadcast only when they are small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wardflow.functions.keys import quoted, text_literal
from wardflow.sources.scratch import pin

BROADCAST_LIMIT_SETTING = "spark.wardflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def join_on(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    nulls_match: bool = True,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named columns, keeping the left side's join keys."""
    right_aliases = {
        column: f"_right_{index}" for index, column in enumerate(join_keys)
    }
    operator = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{quoted(column)} {operator} {alias}"
        for column, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize the right side of a join, measure its size, and mark it for broadcast if it is small.

    Broadcasting avoids shuffling the left side, so key skew has no cost. Above the limit, the join
    shuffles both sides regardless of Spark's estimate, and adaptive query execution splits the
    skewed partitions.
    """
    return broadcast_if_small(pin(df))


def broadcast_if_small(pinned_df: DataFrame) -> DataFrame:
    """Apply the join hint of ``prepare_lookup`` to an already materialized DataFrame."""
    return (
        F.broadcast(pinned_df)
        if _estimate_size_in_bytes(pinned_df) <= broadcast_limit(pinned_df)
        else pinned_df.hint("merge")
    )


def broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast threshold for lookups, in bytes."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup that has one row per key, using null-safe equality."""
    return join_on(df, prepare_lookup(lookup_df), join_keys, how)


def build_pushdown_filter(
    df: DataFrame, columns: Sequence[str], max_values: int = 1000
) -> Column:
    """Build a predicate that matches at least the values that ``df`` has in the given string columns.

    Applied to a stored table before a join with ``df``, it is pushed down to the Parquet scan to skip
    non-matching row groups. Above ``max_values`` distinct combinations, it matches every row.
    """
    combinations = (
        df.select(*columns).distinct().take(max_values + 1) if columns else []
    )
    if not columns or len(combinations) > max_values:
        return F.lit(True)
    predicates = []
    for column in columns:
        values = {combination[column] for combination in combinations}
        in_list = ", ".join(map(text_literal, values - {None})) or "NULL"
        predicates.append(
            f"({quoted(column)} IN ({in_list}) OR {None in values} AND {quoted(column)} IS NULL)"
        )
    return F.expr(" AND ".join(predicates))


def _estimate_size_in_bytes(df: DataFrame) -> int:
    length_exprs = [
        f"coalesce(octet_length(cast({quoted(field.name)} AS string)), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    row_size = " + ".join(
        [f"{_BYTES_PER_FIELD * (len(df.columns) + 1)}L", *length_exprs]
    )
    return df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]
