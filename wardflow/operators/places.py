"""Filter Parquet rows by position (file and row index) to avoid shuffling wide rows.

Rows are selected using only the required columns, and the selection is applied to a second scan as a
bitmap lookup with one bit per row. A lookup too large to broadcast uses a shuffle join on equal-sized blocks.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.keys import fast_hash
from wardflow.operators.joins import broadcast_limit, broadcast_if_small, join_on
from wardflow.sources.scratch import checkpoint_in_small_splits, staged

# Below this row count, shuffling full rows is faster than the extra scans needed to avoid it.
ROW_THRESHOLD_SETTING = "spark.wardflow.manyRows"
DEFAULT_ROW_THRESHOLD = 100_000

POSITION_COLUMNS = ("_block", "_bit")

# Number of bits in one Spark bitmap.
_BLOCK_ROWS = 32_768

# Size of one block in a lookup, including its key.
_BLOCK_BYTES = _BLOCK_ROWS // 8 + 64

# Bits allocated per key in the prefilter, giving a false positive rate of about 3%.
_BITS_PER_KEY = 32


def get_row_threshold(df: DataFrame) -> int:
    """Return the minimum row count at which keeping wide columns out of a shuffle is worthwhile."""
    return int(
        df.sparkSession.conf.get(ROW_THRESHOLD_SETTING, str(DEFAULT_ROW_THRESHOLD))
    )


def with_row_position(df: DataFrame) -> DataFrame:
    """Add the ``POSITION_COLUMNS`` to a DataFrame read from Parquet files."""
    metadata = df.metadataColumn("_metadata")
    bit = metadata["row_index"] % _BLOCK_ROWS
    return df.withColumns(
        {
            "_block": F.xxhash64(metadata["file_path"], metadata["row_index"] - bit),
            "_bit": bit,
        }
    )


def with_row_position_if_large(df: DataFrame) -> DataFrame | None:
    """Add row positions. Return None if ``df`` is small, not from Parquet, or repeats positions (e.g. after a join)."""
    try:
        positioned_df = with_row_position(df)
    except AnalysisException:
        return None
    counts_df = positioned_df.groupBy("_block", F.expr("_bit div 64")).agg(
        F.count("*").alias("rows"),
        F.expr("bit_count(bit_or(shiftleft(1L, int(_bit % 64)))) AS places"),
    )
    row_count, position_count = counts_df.selectExpr(
        "zeroifnull(sum(rows))", "zeroifnull(sum(places))"
    ).first()
    return (
        positioned_df if position_count == row_count >= get_row_threshold(df) else None
    )


def build_position_bitmaps(
    selected_df: DataFrame, besides: DataFrame | None = None
) -> DataFrame:
    """Eagerly build bitmaps of the positions in ``selected_df``, merged with any existing bitmaps in ``besides``."""
    bitmaps = selected_df.groupBy("_block").agg(
        F.bitmap_construct_agg("_bit").alias("_bitmap")
    )
    if besides is not None:
        bitmaps = (
            bitmaps.union(besides)
            .groupBy("_block")
            .agg(F.bitmap_or_agg("_bitmap").alias("_bitmap"))
        )
    return checkpoint_in_small_splits(bitmaps)


def flagged(
    positioned_df: DataFrame, bitmaps: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether a row's position is set in bitmaps from ``build_position_bitmaps``."""
    return (
        _join_bitmaps(positioned_df, broadcast_if_small(bitmaps))
        .withColumn(flag_column, _is_bit_set())
        .drop("_bitmap")
    )


def filter_by_position(
    positioned_df: DataFrame, selected_df: DataFrame, besides: DataFrame | None = None
) -> DataFrame:
    """Keep the rows whose position occurs in ``selected_df`` or is set in the ``besides`` bitmaps."""
    return (
        flagged(positioned_df, build_position_bitmaps(selected_df, besides), "_chosen")
        .filter("_chosen")
        .drop(*POSITION_COLUMNS, "_chosen")
    )


def exclude_by_position(positioned_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows whose position occurs in ``excluded_df``."""
    return (
        flagged(positioned_df, build_position_bitmaps(excluded_df), "_chosen")
        .filter("NOT _chosen")
        .drop(*POSITION_COLUMNS, "_chosen")
    )


def filter_with_column_pruning(
    df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn``, which must only drop rows. On large Parquet inputs it reads only the columns it uses."""
    positioned_df = with_row_position_if_large(df)
    return (
        filter_fn(df)
        if positioned_df is None
        else filter_by_position(positioned_df, filter_fn(positioned_df))
    )


def reuse_filtered_rows(
    source: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> AbstractContextManager[DataFrame]:
    """Return a context manager for rereading ``filter_fn(source)``, which should filter by position where possible.

    Rows selected from Parquet files by a broadcast lookup are reread from those files. Otherwise they are ``staged``.
    """
    positioned_df = with_row_position_if_large(source)
    filtered_df = filter_fn(source)
    if positioned_df is None or positioned_df.select(
        "_block"
    ).distinct().count() * _BLOCK_BYTES > broadcast_limit(source):
        return staged(filtered_df)
    return nullcontext(filtered_df)


def summarise_with_preaggregation(
    df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate_fn``, an aggregation with a small result that takes the min or max of strings or structs.

    Spark uses sort-based aggregation for these, so large inputs are aggregated eagerly in splits that fit in memory.
    """
    return (
        aggregate_fn(df)
        if df.count() < get_row_threshold(df)
        else checkpoint_in_small_splits(aggregate_fn(df))
    )


def prefilter_by_key_hash(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` before a shuffle join, keeping all rows whose key is in ``other_df`` plus false positives.

    As in a Bloom filter, a row's bit position is a hash of its key. The bitmaps are always broadcast, so the
    false positive rate rises once the keys exceed their capacity. The inputs should be cheap to rescan.
    """
    if df.select(*join_keys).dtypes != other_df.select(
        *join_keys
    ).dtypes or df.count() < get_row_threshold(df):
        return df
    key_count = other_df.count()
    bit_count = _BLOCK_ROWS * min(
        key_count * _BITS_PER_KEY // _BLOCK_ROWS + 1,
        broadcast_limit(df) // _BLOCK_BYTES,
    )
    if bit_count <= key_count:
        return df
    position = F.pmod(fast_hash(join_keys), F.lit(bit_count))
    position_exprs = {
        "_block": F.floor(position / _BLOCK_ROWS),
        "_bit": position % _BLOCK_ROWS,
    }
    return filter_by_position(
        df.withColumns(position_exprs), other_df.withColumns(position_exprs)
    )


def _join_bitmaps(positioned_df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    # Convert bitmaps to arrays of longs: an array is indexed in place, whereas a binary value is copied per row.
    word_expr = "bigint(conv(hex(substring(_bitmap, start, 8)), 16, -10))"
    array_bitmaps = bitmaps.withColumn(
        "_bitmap",
        F.expr(f"transform(sequence(1, {_BLOCK_ROWS // 8}, 8), start -> {word_expr})"),
    )
    return join_on(positioned_df, array_bitmaps, ["_block"], "left", nulls_match=False)


def _is_bit_set() -> Column:
    # Words are big-endian, so XOR with 56 reverses the byte order of the bit index.
    return F.expr(
        "if(_bitmap IS NULL, 0, getbit(_bitmap[int(_bit div 64)], int(_bit % 64) ^ 56)) = 1"
    )
