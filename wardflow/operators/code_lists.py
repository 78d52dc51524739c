"""Dictionary-encode groups of descriptive columns to reduce row size during shuffles and sorts."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.keys import quoted
from wardflow.operators.places import get_row_threshold
from wardflow.operators.reshape import alias_columns
from wardflow.sources.scratch import pin
from wardflow.sources.table import rebalance_by_partition

MAX_LIST_BYTES = 32 * 2**20

_BITS_PER_WORD = 63

ColumnGroups = Sequence[Sequence[str]]


@dataclass(frozen=True)
class EncodingDictionary:
    """A column group's distinct values with order-preserving codes, and the column and bit range storing the code."""

    columns: Sequence[str]
    entries: DataFrame
    word: str
    shift: int
    bits: int

    @property
    def name(self) -> str:
        return f"{self.word}_{self.shift}"

    @property
    def number(self) -> Column:
        return F.expr(f"shiftright({self.word}, {self.shift}) & {2**self.bits - 1}L")


@dataclass(frozen=True)
class CodeLists:
    """Encoding dictionaries for a DataFrame's column groups. Multiple codes are bit-packed into one column."""

    lists: Sequence[EncodingDictionary]

    @classmethod
    def of(
        cls, rows: DataFrame, groups: ColumnGroups, keep: Collection[str] = ()
    ) -> "CodeLists":
        """Build a dictionary per group in one scan of its columns, skipping missing columns and those in ``keep``.

        A group is left unencoded if its dictionary is too large to broadcast or has a hash collision.
        No dictionaries are built for inputs below the row threshold.
        """
        encodable = set(rows.columns) - set(keep)
        groups = [
            columns
            for group in groups
            if (columns := [name for name in group if name in encodable])
        ]
        if not groups or rows.count() < get_row_threshold(rows):
            return cls([])
        group_dfs = [
            rows.select(*map(quoted, group))
            .distinct()
            .withColumns(
                {
                    "_group": F.lit(group_id),
                    "_code": _code(group),
                    "_bytes": _bytes(group),
                }
            )
            for group_id, group in enumerate(groups)
        ]
        entries_df = pin(
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                group_dfs,
            )
        )
        hash_stats_df = entries_df.groupBy("_group", "_code").agg(
            F.count("*").alias("uses"), F.sum("_bytes").alias("bytes")
        )
        is_eligible = (F.max("uses") == 1) & (F.sum("bytes") <= MAX_LIST_BYTES)
        group_stats_df = hash_stats_df.groupBy("_group").agg(
            F.count("*"), is_eligible.alias("fits")
        )
        cardinalities = dict(
            sorted(group_stats_df.filter("fits").drop("fits").collect())
        )

        window = Window.partitionBy("_group").orderBy(
            *[quoted(name) for group in groups for name in group]
        )
        eligible_df = entries_df.filter(F.col("_group").isin(list(cardinalities)))
        numbered_df = pin(
            eligible_df.withColumn(
                "_number", F.row_number().over(window).cast("bigint")
            )
        )
        dictionaries, word_index, shift = [], 0, 0
        for group_id, cardinality in cardinalities.items():
            bits = cardinality.bit_length()
            if shift + bits > _BITS_PER_WORD:
                word_index, shift = word_index + 1, 0
            dictionaries.append(
                EncodingDictionary(
                    groups[group_id],
                    numbered_df.filter(f"_group = {group_id}"),
                    f"_code_{word_index}",
                    shift,
                    bits,
                )
            )
            shift += bits
        return cls(dictionaries)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace column groups with codes. Pass the rows the dictionaries were built from, or a subset of them."""
        if not self.lists:
            return rows
        hashes = {
            dictionary.name: _code(dictionary.columns) for dictionary in self.lists
        }
        rows = _add_optimizer_barrier(
            _pack_non_key_columns(
                rows,
                hashes,
                [name for dictionary in self.lists for name in dictionary.columns],
            )
        )
        packed_codes = {}
        for dictionary in self.lists:
            lookup_df = dictionary.entries.selectExpr(
                f"_code AS {dictionary.name}", f"_number AS {dictionary.name}_number"
            )
            rows = rows.join(F.broadcast(lookup_df), dictionary.name, "left")
            packed_codes[dictionary.word] = packed_codes.get(
                dictionary.word, 0
            ) + F.shiftleft(f"{dictionary.name}_number", dictionary.shift)
        return rows.select("_row.*", *alias_columns(packed_codes))

    def decode(self, rows: DataFrame, sorted_by: Sequence[str] = ()) -> DataFrame:
        """Restore the groups after the other columns, without a shuffle. Spark retains the ``sorted_by`` ordering."""
        if not self.lists:
            return rows
        codes = {dictionary.name: dictionary.number for dictionary in self.lists}
        sort_columns = {name: F.col(quoted(name)) for name in sorted_by}
        rows = _pack_non_key_columns(
            rows,
            sort_columns | codes,
            [*sort_columns, *(dictionary.word for dictionary in self.lists)],
        )
        for dictionary in self.lists:
            values_expr = f"struct({', '.join(map(quoted, dictionary.columns))}) AS {dictionary.name}_values"
            lookup_df = dictionary.entries.selectExpr(
                f"_number AS {dictionary.name}", values_expr
            )
            rows = rows.join(F.broadcast(lookup_df), dictionary.name, "left")
        return rows.select(
            "_row.*", *sort_columns.values(), *[f"{name}_values.*" for name in codes]
        )

    def sort_key(self, column: str) -> Column:
        """Return an expression that sorts encoded rows by ``column``, which must be unencoded or first in its group."""
        return next(
            (
                dictionary.number
                for dictionary in self.lists
                if column in dictionary.columns
            ),
            F.col(quoted(column)),
        )


def repartition_with_encoding(
    rows: DataFrame,
    partition_by: Sequence[str],
    groups: ColumnGroups,
    sort_by: str | None = None,
) -> DataFrame:
    """Apply ``rebalance_by_partition`` with ``groups`` encoded during the shuffle. ``rows`` should be cheap to rescan.

    If ``sort_by`` is set, each partition is also sorted by that column before decoding, while rows are still narrow.
    """
    groups = [sorted(group, key=lambda name: name != sort_by) for group in groups]
    encoder = CodeLists.of(rows, groups, keep=partition_by)
    rebalanced_df = rebalance_by_partition(encoder.encode(rows), partition_by)
    if sort_by:
        rebalanced_df = _add_optimizer_barrier(
            rebalanced_df.sortWithinPartitions(*partition_by, encoder.sort_key(sort_by))
        )
    return encoder.decode(rebalanced_df, partition_by if sort_by else ()).selectExpr(
        *map(quoted, rows.columns)
    )


def _pack_non_key_columns(
    rows: DataFrame, keys: dict[str, Column], exclude: Sequence[str]
) -> DataFrame:
    """Select the keys plus one struct of the other columns, which chained joins copy faster than separate fields."""
    return rows.select(
        F.struct(*map(quoted, rows.drop(*exclude).columns)).alias("_row"),
        *alias_columns(keys),
    )


def _add_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Add a row-count observation that separates the plan from downstream joins without changing the data.

    Otherwise Spark eliminates a sort before those joins, and fuses a wide scan with them into code too long to compile.
    """
    return rows.observe(f"rows_{uuid4().hex}", F.count("*"))


def _code(group: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so without the null flags (x, NULL) and (NULL, x) would collide.
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(quoted, group))})"
    )


def _bytes(group: Sequence[str]) -> Column:
    return F.expr(
        " + ".join(
            f"16 + zeroifnull(octet_length(string({name})))"
            for name in map(quoted, group)
        )
    )
