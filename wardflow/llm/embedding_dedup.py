"""Deduplicate embeddings by cosine similarity, keeping one from each group of near-duplicates.

Spherical k-means clusters the vectors into cells, and only vectors that share a cell are compared (Abbas
et al., "SemDeDup", 2023). Each vector is assigned to several cells, so few pairs are missed at cell boundaries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.frames import column
from wardflow.llm.tiles import UnionFind, TileBatch, map_tiles, with_components
from wardflow.llm.vectors import (
    as_matrix,
    get_count_and_width,
    is_finite,
    k_means,
    find_nearest_centres,
    iter_row_blocks,
    sample_matrix,
)
from wardflow.llm.workers import prepare_workers
from wardflow.operators.joins import join_lookup
from wardflow.sources.scratch import pin

# Two 64-bit hashes serve as a vector's key, so the vectors themselves are shuffled only for comparison.
_DIGEST_COLUMNS = ["digest_0", "digest_1"]


@dataclass(frozen=True)
class CellConfig:
    """Settings for assigning vectors to k-means cells.

    count: the number of cells. Defaults to twice the square root of the number of distinct vectors.
    probes: the number of nearest cells per vector. More probes improve recall but cost more. Smaller cells
        miss more pairs, so this defaults to the natural log of the cell count, rounded up, and at least five.
    sample_values: the maximum total number of vector components in the k-means training sample.
    block_rows: cells with more vectors than this are compared in blocks of about this size.
    """

    count: int | None = None
    probes: int | None = None
    sample_values: int = 2**21
    block_rows: int = 4096
    seed: int = 1

    def probes_among(self, num_cells: int) -> int:
        """Return the number of cells each vector is assigned to, out of ``num_cells``."""
        return min(num_cells, self.probes or max(5, math.ceil(math.log(num_cells))))


def group_similar_embeddings(
    embeddings_df: DataFrame,
    min_cosine: float = 0.9,
    cells: CellConfig = CellConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings, returning the id, ``n_links``, ``component_id`` and ``kept`` per input row.

    n_links: the number of other rows found with a cosine similarity of at least ``min_cosine``, in double precision.
    component_id: the smallest id in the row's connected component. Rows with that id are kept.

    Vectors that are null, empty or zero, or have a null or non-finite element, match nothing. Shorter
    vectors are zero-padded. Duplicate rows match each other. Rows with a null id are matched too, but
    are kept only if every id in their component is null. Other columns are ignored. Identical vectors
    are deduplicated before the search, so they add no comparisons.
    """
    df = embeddings_df.select(
        column(id_column).alias("id"), column(vector_column).alias("vector")
    )
    df = df.withColumns(
        {
            name: F.xxhash64(F.lit(seed), "vector")
            for seed, name in enumerate(_DIGEST_COLUMNS)
        }
    )
    df = df.withColumn(
        "usable",
        is_finite(F.col("vector")) & F.exists("vector", lambda value: value != 0),
    )
    aggs = (
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    nodes_df = pin(
        df.filter("usable")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(*aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )

    num_vectors, width = get_count_and_width(nodes_df)
    assignments_df = _assign_to_cells(
        nodes_df.select("node", "copies", "vector"), num_vectors, width, cells
    )
    find_edges = partial(_find_edges_in_cells, min_cosine, width)
    edges_df = pin(
        map_tiles(
            assignments_df,
            cells.block_rows,
            find_edges,
            "node long, root long, links long",
        )
    )

    components_df = with_components(
        nodes_df.drop("vector"), edges_df.selectExpr("node AS a", "root AS b")
    )
    components_df = join_lookup(
        components_df,
        edges_df.groupBy("node").agg(F.sum("links").alias("links")),
        ["node"],
    )
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    linked_df = components_df.select(
        *_DIGEST_COLUMNS, F.lit(True).alias("usable"), n_links, "component_id"
    ).filter("n_links > 0")
    component_id = F.coalesce("component_id", "id")
    return join_lookup(
        df.drop("vector"), linked_df, [*_DIGEST_COLUMNS, "usable"]
    ).select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _assign_to_cells(
    nodes_df: DataFrame, num_vectors: int, width: int, cells: CellConfig
) -> DataFrame:
    """Assign each vector to its nearest cells, returning one row per assignment with the cell id in ``group``."""
    sample = _l2_normalize(
        sample_matrix(nodes_df, width, cells.sample_values, cells.seed)
    )
    centres = k_means(
        sample, cells.count or math.ceil(2 * math.sqrt(num_vectors)), spherical=True
    )
    prepare_workers(nodes_df.sparkSession)
    broadcast_centres = nodes_df.sparkSession.sparkContext.broadcast(centres)
    num_probes = cells.probes_among(len(centres))

    @F.arrow_udf("array<int>")
    def nearest_cells_udf(vectors: pa.Array) -> pa.Array:
        nearest = find_nearest_centres(
            _l2_normalize(as_matrix(vectors, width)),
            broadcast_centres.value,
            num_probes,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * num_probes, nearest.ravel()
        )

    return pin(nodes_df.withColumn("cells", nearest_cells_udf("vector"))).withColumn(
        "group", F.explode("cells")
    )


def _find_edges_in_cells(
    min_cosine: float, width: int, tiles: TileBatch
) -> pa.RecordBatch:
    """Return the number of matching rows and the union-find root for each vector that has a match."""
    vectors = _rescale_vectors(as_matrix(tiles.rows["vector"], width))
    norms = np.linalg.norm(vectors, axis=1)
    copies = tiles["copies"]
    nodes = tiles["node"]
    cells = tiles.rows["cells"].flatten().to_numpy().reshape(len(nodes), -1)
    earlier_cells = np.where(cells < tiles["group"][:, None], cells, -1)
    link_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))

    for rows, candidates in _iter_comparison_blocks(tiles):
        similarities = (
            vectors[rows]
            @ vectors[candidates].T
            / np.outer(norms[rows], norms[candidates])
        )
        left, right = np.add(
            np.nonzero(similarities >= min_cosine), [[rows.start], [candidates.start]]
        )
        # Count a pair only in the first cell it shares, to avoid double counting.
        pair_mask = right >= tiles.first_partner[left]
        pair_mask &= ~(earlier_cells[left, :, None] == cells[right, None, :]).any(
            axis=(1, 2)
        )
        left, right = left[pair_mask], right[pair_mask]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    return pa.record_batch(
        {"node": nodes, "root": nodes[union_find.roots], "links": link_counts}
    ).filter(link_counts > 0)


def _iter_comparison_blocks(tiles: TileBatch) -> Iterator[tuple[slice, slice]]:
    """Yield ``(rows, candidates)`` slices that cover all tiles, with about a million pairs per block."""
    for start in tiles.starts:
        tile_end = tiles.end[start]
        rows_end = start + np.count_nonzero(
            tiles.first_partner[start:tile_end] < tile_end
        )
        for block in iter_row_blocks(rows_end - start, tile_end - start):
            rows = slice(start + block.start, min(rows_end, start + block.stop))
            yield rows, slice(tiles.first_partner[rows.start], tile_end)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale as doubles so norms neither overflow nor underflow. Scaling by a power of two preserves cosines exactly."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
