"""All-pairs comparison within groups of any size, using bounded tasks and without materializing the pairs.

Large groups are split into blocks, and each pair of blocks forms a tile that can be processed independently.
Each task reduces its edges to a spanning forest, so it emits at most one row per input row.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.workers import prepare_workers
from wardflow.operators.components import connected_components
from wardflow.operators.joins import join_lookup, join_on


class TileBatch:
    """A batch of complete tiles. Row ``i`` is compared with the rows in ``range(first_partner[i], end[i])``.

    In a single-block tile, each row is compared with all later rows. In a two-block tile, each row of
    the first block is compared with every row of the second.
    """

    def __init__(self, rows: pa.RecordBatch, starts: np.ndarray) -> None:
        self.rows, self.starts = rows, starts
        side = self["side"]
        tile_sizes = np.diff(starts, append=len(rows))
        self.end = np.repeat(starts + tile_sizes, tile_sizes)
        second_block_start = np.repeat(
            starts + np.add.reduceat(side < 0, starts), tile_sizes
        )
        self.first_partner = np.select(
            [side < 0, side > 0],
            [second_block_start, self.end],
            np.arange(len(rows)) + 1,
        )

    def __getitem__(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()


class UnionFind:
    """Union-find over a task's rows. ``roots`` always maps each row to the smallest row index in its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def map_tiles(
    members_df: DataFrame,
    block_rows: int,
    compare: Callable[[TileBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover each ``node`` pair in a ``group`` once. Scans ``members_df`` twice."""
    prepare_workers(members_df.sparkSession)
    large_groups_df = (
        members_df.groupBy("group")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    tiled_df = (
        join_lookup(members_df, large_groups_df, ["group"])
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .withColumn("tile", F.expr("least(own, other) * blocks + greatest(own, other)"))
        .withColumn("side", F.expr("tinyint(sign(own - other))"))
        .drop("blocks", "own", "other")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "side")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(compare, _iter_complete_tiles(batches))

    return tiled_df.mapInArrow(compare_partition, schema)


def with_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add connected-component columns to the nodes (``node``, ``first_id``), given the edges (``a``, ``b``).

    Adds ``linked`` (whether the node has an edge), ``component`` (the component's representative node)
    and ``component_id`` (the component's smallest ``first_id``). Scans ``nodes_df`` twice.
    """
    labelled_df = join_on(nodes_df, connected_components(edges_df), ["node"], "left")
    min_ids_df = (
        labelled_df.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    labelled_df = labelled_df.withColumns(
        {
            "linked": F.col("component").isNotNull(),
            "component": F.coalesce("component", "node"),
        }
    )
    return join_lookup(labelled_df, min_ids_df, ["component"]).withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[TileBatch]:
    """Yield batches of complete tiles, buffering each batch's last tile because it may continue in the next."""
    buffered = None
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        is_boundary = (np.diff(rows["group"]) != 0) | (np.diff(rows["tile"]) != 0)
        *starts, last_start = np.flatnonzero(np.append(True, is_boundary))
        if starts:
            yield TileBatch(rows[:last_start], np.array(starts))
        buffered = rows[last_start:]
    if buffered:
        yield TileBatch(buffered, np.array([0]))
