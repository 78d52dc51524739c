"""Exact maximum inner product search over integer vectors, using a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance from it (Jagadish et al., "iDistance",
2005), then range-partitioned on that key into equal-sized shards. By the triangle inequality, a ring of
vectors at distances in [a, b] is at least ``gap`` away from a query whose distance from the pivot lies
``gap`` outside that interval. Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, this bounds every score in the ring.

Each query first searches its home shard, the one covering its own key. Other shards are pruned unless their
upper bound reaches the k-th best score so far. Pruning effectiveness depends on how clustered the vectors are.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.frames import column, flatten_struct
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
from wardflow.sources.scratch import pin

# These limit the size of the shard bounds, which are broadcast to every task.
MAX_PIVOTS = 2**12
MAX_SHARDS = 2**18

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class IndexConfig:
    """Partitioning and batching settings for indexing and search. None of them affect results.

    pivots: number of pivots; defaults to a quarter of the square root of the number of vectors.
    sample_values: maximum total number of vector components in the sample used to fit the pivots.
    shard_rows, query_rows: approximate number of vectors and queries that a task processes at a time.
    annulus_rows: number of vectors scored per query in each outward or inward scan step.
    """

    pivots: int | None = None
    sample_values: int = 2**20
    shard_rows: int = 8192
    query_rows: int = 4096
    annulus_rows: int = 256
    seed: int = 1


@dataclass(frozen=True)
class ShardBounds:
    """The pivots, plus the distance range and maximum vector norm for each (shard, pivot) pair."""

    pivots: np.ndarray
    shard: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    def shards_to_search(
        self, queries: np.ndarray, thresholds: np.ndarray | None
    ) -> list[np.ndarray]:
        """Return each query's home shard or, given ``thresholds``, all other shards that could reach its threshold."""
        if not len(self.shard):
            return [self.shard] * len(queries)
        selected = []
        for block in iter_row_blocks(len(queries), len(self.shard) + len(self.pivots)):
            distances = _compute_distances(queries[block], self.pivots)[:, self.pivot]
            home_shards = self.shard[
                (
                    distances
                    + _compute_distance_bounds(distances, self.inner, self.outer)
                ).argmin(axis=1),
                None,
            ]
            if thresholds is None:
                selected.extend(home_shards)
                continue
            norms = np.linalg.norm(queries[block], axis=1, keepdims=True)
            is_candidate = (
                _compute_score_bounds(
                    norms, distances, self.inner, self.outer, self.norm
                )
                >= thresholds[block, None]
            )
            selected.extend(
                np.unique(self.shard[mask])
                for mask in is_candidate & (self.shard != home_shards)
            )
        return selected


@dataclass(frozen=True)
class PivotIndex:
    """Sharded index. ``entries`` has the columns ``id``, ``vector``, ``pivot``, ``radius``, ``norm`` and ``shard``."""

    entries: DataFrame
    rings: Broadcast
    layout: IndexConfig


def build_pivot_index(
    vectors: DataFrame,
    config: IndexConfig = IndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> PivotIndex:
    """Index every row that has an id and an integer vector without nulls; see ``vectors.quantise``.

    Shorter vectors are zero-padded, duplicate rows are indexed separately, and other columns are ignored.
    """
    valid_df = pin(_filter_valid_vectors(vectors, id_column, vector_column))
    sc = vectors.sparkSession.sparkContext
    count, width = get_count_and_width(valid_df)
    num_pivots = min(MAX_PIVOTS, config.pivots or math.ceil(math.sqrt(count) / 4))
    pivots = k_means(
        sample_matrix(valid_df, width, config.sample_values, config.seed),
        num_pivots,
        spherical=False,
    )
    prepare_workers(vectors.sparkSession)
    broadcast_pivots = sc.broadcast(pivots)

    @F.arrow_udf("pivot int, radius double, norm double")
    def compute_index_key(batch: pa.Array) -> pa.Array:
        points = as_matrix(batch, width).astype(float)
        nearest = find_nearest_centres(points, broadcast_pivots.value)[:, 0]
        lengths = np.linalg.norm(
            points - broadcast_pivots.value[nearest], axis=1
        ), np.linalg.norm(points, axis=1)
        return pa.StructArray.from_arrays(
            [nearest, *lengths], names=["pivot", "radius", "norm"]
        )

    keyed = pin(
        flatten_struct(valid_df.withColumn("key", compute_index_key("vector")), "key")
    )
    partitioned = keyed.repartitionByRange(
        min(MAX_SHARDS, count // config.shard_rows + 1), "pivot", "radius", "id"
    )
    entries = pin(partitioned.withColumn("shard", F.spark_partition_id()))
    agg_exprs = (
        F.min("radius").alias("inner"),
        F.max("radius").alias("outer"),
        F.max("norm").alias("norm"),
    )
    shard_stats = entries.groupBy("shard", "pivot").agg(*agg_exprs).toArrow()
    bounds = ShardBounds(
        pivots,
        **{name: shard_stats[name].to_numpy() for name in shard_stats.column_names},
    )
    return PivotIndex(entries, sc.broadcast(bounds), config)


def search_top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top-scoring entries per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending id. Scores are exact, but saturate at the 64-bit limits. Queries are validated
    and padded like index rows, and are also deduplicated. ``skip_own_id`` excludes entries with the same
    id as the query. An empty index or query set produces no rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    query_df = _filter_valid_vectors(queries, id_column, vector_column).distinct()
    query_df = query_df.withColumns(
        {"query": F.monotonically_increasing_id(), "floor": F.lit(_LOWEST)}
    )
    query_df = pin(
        query_df.withColumn("shards", _select_candidate_shards(index, at_home=True))
    )
    home_results = pin(_search_shards(index, query_df, k, skip_own_id))

    thresholds = home_results.groupBy("query").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    with_thresholds = query_df.drop("floor").join(
        thresholds.hint("merge"), "query", "left"
    )
    with_thresholds = with_thresholds.withColumn(
        "floor", F.coalesce("floor", F.lit(_LOWEST))
    )
    with_thresholds = pin(
        with_thresholds.withColumn(
            "shards", _select_candidate_shards(index, at_home=False)
        )
    )
    candidates = home_results.union(
        _search_shards(index, with_thresholds, k, skip_own_id)
    )

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    if not dict(df.dtypes)["vector"].endswith("int>"):
        raise TypeError(
            f"{vector_column} must hold arrays of integers; quantise it first"
        )
    valid_df = df.filter(F.col("id").isNotNull() & is_finite(F.col("vector")))
    return valid_df.withColumn("vector", F.col("vector").cast("array<long>"))


def _select_candidate_shards(index: PivotIndex, at_home: bool) -> Column:
    broadcast_bounds = index.rings

    @F.arrow_udf("array<int>")
    def select_shards(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        queries = as_matrix(vectors, broadcast_bounds.value.pivots.shape[1]).astype(
            float
        )
        shard_ids = broadcast_bounds.value.shards_to_search(
            queries, None if at_home else thresholds.to_numpy()
        )
        return pa.array(shard_ids, pa.list_(pa.int32()))

    return select_shards("vector", "floor")


def _search_shards(
    index: PivotIndex, queries: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Search each query's ``shards``. Hot shards are replicated once per block of queries to limit skew."""
    probes = queries.select(
        "query", "id", "vector", "floor", F.explode("shards").alias("shard")
    )
    blocks = pin(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / index.layout.query_rows).alias("blocks")
        )
    )
    probes = probes.join(F.broadcast(blocks), "shard").withColumn(
        "block", F.pmod(F.xxhash64("query"), "blocks")
    )
    entries = index.entries.join(F.broadcast(blocks), "shard").selectExpr(
        "*", "explode(sequence(0, blocks - 1)) block"
    )
    broadcast_bounds = index.rings
    annulus_rows = index.layout.annulus_rows

    def search_shard(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        top_k = _Best(
            query_batch, broadcast_bounds.value.pivots.shape[1], k, skip_own_id
        )
        _search_annuli(
            top_k, shard.sort_by("radius"), broadcast_bounds.value.pivots, annulus_rows
        )
        return top_k.table()

    cogrouped = probes.groupBy("shard", "block").cogroup(
        entries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, "query long, query_id long, vec_id long, score long"
    )


def _search_annuli(
    top_k: "_Best", entries: pa.Table, pivots: np.ndarray, annulus_rows: int
) -> None:
    """Scan each pivot's annuli outward, then inward, from each query's radius until the score bound prunes the rest."""
    ids, radii, norms, pivot_ids = (
        entries[name].to_numpy() for name in ("id", "radius", "norm", "pivot")
    )
    vectors = as_matrix(entries["vector"], pivots.shape[1])
    shard_pivots = np.unique(pivot_ids)

    for pivot, distances in zip(
        shard_pivots,
        _compute_distances(top_k.vectors.astype(float), pivots[shard_pivots]).T,
        strict=True,
    ):
        members = np.flatnonzero(pivot_ids == pivot)
        annuli, max_norm = (
            np.split(members, range(annulus_rows, len(members), annulus_rows)),
            norms[members].max(),
        )
        home_annuli = np.searchsorted(
            [radii[annulus[-1]] for annulus in annuli[:-1]], distances
        )
        for steps, start_steps in (
            (range(len(annuli)), home_annuli),
            (reversed(range(len(annuli))), home_annuli - 1),
        ):
            active = np.empty(0, np.intp)
            for step in steps:
                annulus, active = annuli[step], np.append(
                    active, np.flatnonzero(start_steps == step)
                )
                bounds = _compute_score_bounds(
                    top_k.norms[active],
                    distances[active],
                    *radii[annulus[[0, -1]]],
                    max_norm,
                )
                active = active[bounds >= top_k.floors[active]]
                if len(active):
                    sorted_by_id = annulus[np.argsort(ids[annulus])]
                    top_k.offer(
                        active, ids[sorted_by_id], vectors[sorted_by_id], max_norm
                    )


class _Best:
    """Top-k accumulator for a block of queries. ``floors`` holds the minimum score needed to enter each top k."""

    def __init__(
        self, queries: pa.Table, width: int, k: int, skip_own_id: bool
    ) -> None:
        self.vectors = as_matrix(queries["vector"], width)
        self.floors = queries["floor"].to_numpy().copy()
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self._keys = queries["query"].to_numpy()
        self._ids = queries["id"].to_numpy()
        self._k, self._skip_own_id = k, skip_own_id
        self._top_scores = np.full((len(queries), k), _LOWEST)
        self._found = [np.empty((3, 0), np.int64)]

    def offer(
        self,
        queries: np.ndarray,
        sorted_ids: np.ndarray,
        vectors: np.ndarray,
        max_norm: float,
    ) -> None:
        if self.norms[queries].max() * max_norm < 2**52:
            scores = (
                self.vectors[queries].astype(float) @ vectors.T.astype(float)
            ).astype(np.int64)
        else:
            exact_scores = self.vectors[queries].astype(object) @ vectors.T.astype(
                object
            )
            scores = exact_scores.clip(_LOWEST, _HIGHEST).astype(np.int64)
        eligible = (self._ids[queries, None] != sorted_ids) | (not self._skip_own_id)
        merged_scores = np.hstack(
            [self._top_scores[queries], np.where(eligible, scores, _LOWEST)]
        )
        self._top_scores[queries] = top_scores = np.partition(
            merged_scores, -self._k, axis=1
        )[:, -self._k :]
        self.floors[queries] = thresholds = np.maximum(
            self.floors[queries], top_scores[:, 0]
        )
        tied = eligible & (scores == thresholds[:, None])
        rows, columns = np.nonzero(
            eligible & (scores > thresholds[:, None])
            | tied & (tied.cumsum(axis=1) <= self._k)
        )
        self._found.append(
            np.array([queries[rows], sorted_ids[columns], scores[rows, columns]])
        )

    def table(self) -> pa.Table:
        hits = queries, ids, scores = np.hstack(self._found)
        hits = hits[:, np.lexsort((ids, ~scores, queries))]
        queries, ids, scores = hits[
            :, np.arange(len(ids)) - np.searchsorted(hits[0], hits[0]) < self._k
        ]
        return pa.table(
            {
                "query": self._keys[queries],
                "query_id": self._ids[queries],
                "vec_id": ids,
                "score": scores,
            }
        )


def _compute_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + np.square(pivots).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _compute_distance_bounds(
    distances: np.ndarray, inner: np.ndarray, outer: np.ndarray
) -> np.ndarray:
    return np.maximum(0, np.maximum(inner - distances, distances - outer))


def _compute_score_bounds(
    query_norms: np.ndarray,
    distances: np.ndarray,
    inner: np.ndarray,
    outer: np.ndarray,
    max_norm: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the scores in each ring, with a tolerance so rounding errors never prune a tie."""
    triangle_bound = (
        query_norms**2
        + max_norm**2
        - _compute_distance_bounds(distances, inner, outer) ** 2
    ) / 2
    tolerance = _ROUNDING_TOLERANCE * (query_norms + max_norm + outer) ** 2
    return np.maximum(
        np.minimum(triangle_bound, query_norms * max_norm) + tolerance, float(_LOWEST)
    )
