"""Tests for pivot index top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.llm.corpus import table
from wardflow.llm.pivot_search import IndexConfig, build_pivot_index, search_top_k
from wardflow.llm.vectors import quantise

VECTOR_SCHEMA = "vec_id long, embedding array<long>"
SMALL_SHARD_CONFIG = IndexConfig(
    pivots=12, shard_rows=60, query_rows=20, annulus_rows=7
)


def brute_force_top_k(
    entries: list[tuple], queries: list[tuple], k: int, skip_own_id: bool = True
) -> list[tuple]:
    def clamped_dot(left: list[int], right: list[int]) -> int:
        return max(
            -(2**63),
            min(2**63 - 1, sum(x * y for x, y in zip(left, right, strict=False))),
        )

    result = []
    for query_id, query in queries:
        scored = sorted(
            (-clamped_dot(query, vector), i)
            for i, vector in entries
            if i != query_id or not skip_own_id
        )
        result += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(result)


def test_search_is_exact_and_prunes_shards_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = 1000 * np.eye(8, dtype=int)[rng.integers(8, size=600)] + rng.integers(
        -20, 20, (600, 8)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = build_pivot_index(table(spark, VECTOR_SCHEMA, rows), SMALL_SHARD_CONFIG)
    expected = brute_force_top_k(rows, rows[::5], 5)
    assert (
        collect_sorted_rows(
            search_top_k(index, table(spark, VECTOR_SCHEMA, rows[::5]), 5)
        )
        == expected
    )

    score_thresholds = np.array([score for _, rank, _, score in expected if rank == 5])
    shards_per_query = index.rings.value.shards_to_search(
        vectors[::5].astype(float), score_thresholds
    )
    assert (
        np.mean([len(shards) for shards in shards_per_query])
        < len(set(index.rings.value.shard)) / 2
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(index.entries.groupBy("shard").count())
        )
        < 120
    )


def test_search_handles_varying_norms_and_tied_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 3, (400, 3)) * rng.choice([1, 1, 1, 2, 30], (400, 1))
    rows = list(enumerate(vectors.tolist()))
    index = build_pivot_index(table(spark, VECTOR_SCHEMA, rows), SMALL_SHARD_CONFIG)
    top_k_df = search_top_k(
        index, table(spark, VECTOR_SCHEMA, rows[::4]), 70, skip_own_id=False
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(
        rows, rows[::4], 70, skip_own_id=False
    )


def test_search_handles_edge_case_rows_overflow_and_fewer_than_k_entries(spark):
    valid_rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 3, -1]),
        (3, [2**62, -(2**63)]),
        (4, []),
        (5, [-7]),
        (6, [0, 1, 2]),
    ]
    invalid_rows = [(None, [1, 1]), (7, None), (8, [1, None])]
    vectors_df = table(
        spark,
        f"{VECTOR_SCHEMA}, score int, id int",
        [(*row, 0, 0) for row in [*valid_rows, valid_rows[4], *invalid_rows]],
    )
    top_k_df = search_top_k(
        build_pivot_index(
            vectors_df, IndexConfig(pivots=2, shard_rows=3, annulus_rows=2)
        ),
        vectors_df,
        9,
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(
        [*valid_rows, valid_rows[4]], valid_rows, 9
    )


def test_empty_index_returns_no_results(spark):
    index = build_pivot_index(table(spark, VECTOR_SCHEMA, []))
    assert (
        search_top_k(index, table(spark, VECTOR_SCHEMA, [(1, [1, 2])]), 5).count() == 0
    )


def test_quantise_nulls_non_finite_vectors_and_index_rejects_floats(spark):
    vectors = [[0.5, -0.001, 1e30], [math.nan], [-math.inf], [None], None]
    vectors_df = table(
        spark, "vec_id long, embedding array<float>", list(enumerate(vectors))
    )
    quantised_rows = collect_sorted_rows(
        vectors_df.select("vec_id", quantise(F.col("embedding"), 256))
    )
    assert [vector for _, vector in quantised_rows] == [
        [128, -1, 2**63 - 1],
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(TypeError, match="quantise"):
        build_pivot_index(vectors_df)
