"""Upsert, delete and replace operations for DataFrames and stored tables.

For a stored table, a scan of the key columns first finds the folders containing matching rows. Only
those are rewritten, new rows are appended, and the change is committed atomically. Where a function
takes ``narrow_by``, it lists low-cardinality string columns of the key, such as the facility.
They are pushed down to the scan to skip stored rows whose values do not occur in the incoming data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardflow.functions.keys import short_fingerprint
from wardflow.operators.joins import prepare_lookup, join_on, build_pushdown_filter
from wardflow.operators.places import (
    POSITION_COLUMNS,
    exclude_by_position,
    prefilter_by_key_hash,
    filter_with_column_pruning,
    with_row_position,
)
from wardflow.operators.reshape import get_existing_columns
from wardflow.sources.scratch import pin
from wardflow.sources.table import (
    Table,
    source_file_path,
    relative_data_dir,
    rebalance_by_partition,
)

# If a rewrite retains at most this fraction of rows, rebalance them to avoid one small file per input file.
_LOW_RETENTION_RATIO = 1 / 8


@dataclass(frozen=True)
class WriteMetrics:
    """Row counts for a single write. A replaced row counts as both deleted and inserted."""

    previous_rows: int
    deleted_rows: int
    inserted_rows: int

    @property
    def net_change(self) -> int:
        return self.inserted_rows - self.deleted_rows

    @property
    def final_rows(self) -> int:
        return self.previous_rows + self.net_change


def resolve_key_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the key columns present in ``df``. Raise if there are none, which means the wrong feed was loaded."""
    columns = get_existing_columns(df, key)
    if not columns:
        raise ValueError(f"the batch has none of the key columns {list(key)}")
    return columns


def delete_matching(
    target: DataFrame, deletes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target without the rows whose key occurs in ``deletes_df``."""
    return join_on(target, deletes_df.select(*key), key, "left_anti")


def replace_groups(
    target: DataFrame, groups_df: DataFrame, key: Sequence[str], new_df: DataFrame
) -> DataFrame:
    """Replace all target rows whose key occurs in ``groups_df`` with ``new_df``."""
    return delete_matching(target, groups_df, key).unionByName(
        new_df, allowMissingColumns=True
    )


def upsert(
    target: DataFrame, source: DataFrame, key: Sequence[str], nulls_match: bool = True
) -> DataFrame:
    """Replace matched target rows with their source row and insert unmatched source rows, like SQL MERGE.

    The source must have one row per key. If several target rows match, the source row appears once for each.
    Skewed target keys are always on a join side that adaptive query execution can split.
    """
    unchanged_df = filter_with_column_pruning(
        target,
        lambda df: join_on(df, source.select(*key), key, "left_anti", nulls_match),
    )
    updated_df = join_on(source, target.select(*key), key, "inner", nulls_match)
    inserted_df = join_on(
        source, target.select(*key).distinct(), key, "left_anti", nulls_match
    )
    return unchanged_df.unionByName(
        updated_df.union(inserted_df), allowMissingColumns=True
    )


def delete_from(
    table: Table, deletes_df: DataFrame, key: Sequence[str]
) -> WriteMetrics:
    """Apply ``delete_matching`` to a stored table."""
    keys_df = prepare_lookup(deletes_df.select(*key).distinct())
    return _rewrite_matches(
        table, keys_df, key, lambda target: delete_matching(target, keys_df, key)
    )


def replace_groups_in(
    table: Table,
    groups_df: DataFrame,
    key: Sequence[str],
    new_df: DataFrame,
    narrow_by: Sequence[str] = (),
) -> WriteMetrics:
    """Apply ``replace_groups`` to a stored table, creating it if missing. Use ``prepare_lookup`` on the groups first."""
    if not table.exists():
        return overwrite_table(table, new_df)

    def rewrite(target: DataFrame) -> DataFrame:
        retained_df = delete_matching(target, groups_df, key)
        if (
            table.partition_by
            and retained_df.count() <= _LOW_RETENTION_RATIO * target.count()
        ):
            return rebalance_by_partition(retained_df, table.partition_by).unionByName(
                new_df, allowMissingColumns=True
            )
        return replace_groups(target, groups_df, key, new_df)

    return _rewrite_matches(table, groups_df, key, rewrite, narrow_by=narrow_by)


def overwrite_table(table: Table, new_df: DataFrame) -> WriteMetrics:
    """Create the table or overwrite all of its rows."""
    previous_count = table.read().count() if table.exists() else 0
    table.overwrite(new_df)
    return WriteMetrics(previous_count, previous_count, table.read().count())


def upsert_into(
    table: Table, source: DataFrame, key: Sequence[str], nulls_match: bool = True
) -> WriteMetrics:
    """Apply ``upsert`` to a stored table, creating it if missing. Pass a stored or pinned source."""
    if not table.exists():
        return overwrite_table(table, source)
    keys_df = prepare_lookup(source.select(*key))
    return _rewrite_matches(
        table,
        keys_df,
        key,
        lambda target: upsert(target, source, key, nulls_match),
        nulls_match,
    )


def upsert_small_table(table: Table, source: DataFrame, key: Sequence[str]) -> None:
    """Upsert by fully rewriting a table with unique keys. Intended for logs with one row per file, load or day."""
    table.overwrite(
        replace_groups(table.read(), source, key, source) if table.exists() else source
    )


def upsert_newer_into(
    table: Table,
    source: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    narrow_by: Sequence[str] = (),
) -> WriteMetrics:
    """Upsert, replacing stored rows only with newer ones, so that loads are idempotent and order-independent.

    Both sides must have one row per key, and the last ``order_by`` column must identify a row. An updated
    row records the previous id in ``replaced_<column>``. To match versions, only key fingerprints and ids
    are shuffled, and only for stored rows that may have a match; superseded rows are then dropped by
    position. Pass a stored or pinned source.
    """
    id_column = order_by[-1]
    base_version = table.version()
    target = table.read(base_version)
    candidates_df = with_row_position(
        prefilter_by_key_hash(
            target.filter(build_pushdown_filter(source, narrow_by)), source, key
        )
    )
    key_digest = short_fingerprint(key)
    existing_df = candidates_df.select(
        key_digest.alias("key"),
        F.struct(*order_by).alias("old"),
        source_file_path().alias("file"),
        *POSITION_COLUMNS,
    )
    matches_df = existing_df.join(
        source.select(key_digest.alias("key"), F.struct(*order_by).alias("new")).hint(
            "merge"
        ),
        "key",
    )
    matches_df = pin(
        matches_df.selectExpr(
            "file",
            *POSITION_COLUMNS,
            f"old.{id_column} AS old",
            f"new.{id_column} AS new",
            "new > old AS wins",
        )
    )

    match_counts = _count_rows_per_folder(matches_df, "wins")
    superseded_counts = {
        folder: count for folder, is_newer, count in match_counts if is_newer
    }
    inserted_count = source.count() - sum(
        count for _, is_newer, count in match_counts if not is_newer
    )
    if inserted_count:
        affected, unaffected = table.split(base_version, superseded_counts)
        match_lookup_df = prepare_lookup(
            matches_df.selectExpr(
                f"new AS {id_column}", f"old AS replaced_{id_column}", "wins"
            )
        )
        upserts_df = (
            source.drop(f"replaced_{id_column}")
            .join(match_lookup_df, id_column, "left")
            .filter("wins IS NOT FALSE")
        )
        retained_df = exclude_by_position(
            with_row_position(table.read(base_version, affected)),
            matches_df.filter("wins"),
        )
        table.rewrite(
            base_version,
            unaffected,
            retained_df.unionByName(upserts_df.drop("wins"), allowMissingColumns=True),
        )
    return WriteMetrics(target.count(), sum(superseded_counts.values()), inserted_count)


def _rewrite_matches(
    table: Table,
    keys_df: DataFrame,
    key: Sequence[str],
    rewrite_fn: Callable[[DataFrame], DataFrame],
    nulls_match: bool = True,
    narrow_by: Sequence[str] = (),
) -> WriteMetrics:
    base_version = table.version()
    target = table.read(base_version)
    candidates_df = target.filter(build_pushdown_filter(keys_df, narrow_by)).select(
        *key, source_file_path().alias("file")
    )
    match_counts = dict(
        _count_rows_per_folder(
            join_on(candidates_df, keys_df, key, "left_semi", nulls_match)
        )
    )
    affected, unaffected = table.split(base_version, match_counts)
    table.rewrite(
        base_version, unaffected, rewrite_fn(table.read(base_version, affected))
    )
    previous_count = target.count()
    deleted_count = sum(match_counts.values())
    return WriteMetrics(
        previous_count,
        deleted_count,
        table.read().count() - previous_count + deleted_count,
    )


def _count_rows_per_folder(df: DataFrame, *group_by: str) -> list[Row]:
    """Count rows by the folder of their ``file``. The collected result is bounded by the table's folder count."""
    file_counts_df = df.groupBy("file", *group_by).count()
    return (
        file_counts_df.groupBy(relative_data_dir("file"), *group_by)
        .sum("count")
        .collect()
    )
