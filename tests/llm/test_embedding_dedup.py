"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_sorted_rows
from tests.llm.brute_force import brute_force_embedding_groups, l2_normalize
from tests.llm.corpus import table
from wardflow.llm.embedding_dedup import CellConfig, group_similar_embeddings

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("cells", "others"),
    [(CellConfig(count=3, probes=3, block_rows=50), 100), (CellConfig(count=1), 1500)],
)
def test_pairs_are_counted_once_across_cells_and_blocks(spark, cells, others):
    rng = np.random.default_rng(1)
    cluster = 1 + 0.35 * rng.normal(size=(100, 12))
    duplicates = np.tile(np.arange(12.0), (100, 1))
    vectors = rng.permutation(
        np.vstack([cluster, duplicates, rng.normal(size=(others, 12))])
    )
    embeddings_df = table(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    assert collect_sorted_rows(
        group_similar_embeddings(embeddings_df, cells=cells)
    ) == brute_force_embedding_groups(vectors)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        noise - originals * (noise * originals).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(2000) % 4, 0.9001, 0.8999)[:, None]
    vectors = np.vstack(
        [originals, 3 * (cosines * originals + np.sqrt(1 - cosines**2) * orthogonal)]
    )

    actual = collect_sorted_rows(
        group_similar_embeddings(
            table(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
        )
    )
    link_counts, expected_link_counts = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_embedding_groups(vectors))
    )
    assert (link_counts <= expected_link_counts).all()
    assert link_counts.sum() >= 0.97 * expected_link_counts.sum() > 0


def test_high_recall_near_threshold_with_thousands_of_cells(spark):
    rng, num_pairs = np.random.default_rng(3), 12_000
    originals = l2_normalize(rng.normal(size=(num_pairs, 64)))
    noise = rng.normal(size=(num_pairs, 64))
    orthogonal = l2_normalize(
        noise - originals * (noise * originals).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [originals, 0.9001 * originals + math.sqrt(1 - 0.9001**2) * orthogonal]
    )
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(2 * num_pairs), "embedding": list(vectors)})
    )

    groups_df = group_similar_embeddings(
        embeddings_df, cells=CellConfig(count=4096, sample_values=4096 * 64)
    )
    assert (
        groups_df.filter(f"component_id = vec_id - {num_pairs}").count()
        >= 0.99 * num_pairs
    )


def test_handles_edge_case_vectors_ids_and_columns(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf],
    ]
    valid_rows = [
        (20, [1.0]),
        (20, [1.0]),
        (21, [1e300, 1e290, 0.0]),
        (None, [1e-300, 0.0]),
        (None, [0.0, 1.0]),
    ]
    rows = [(*row, "extra", 1) for row in [*enumerate(invalid_vectors), *valid_rows]]
    assert collect_sorted_rows(
        group_similar_embeddings(
            table(spark, f"{VECTOR_SCHEMA}, n_links string, vector int", rows)
        )
    ) == [
        (None, 0, None, True),
        (None, 3, 20, False),
        *[(row, 0, row, True) for row in range(len(invalid_vectors))],
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no row", "no usable vector"])
def test_handles_input_without_valid_vectors(spark, rows):
    assert collect_sorted_rows(
        group_similar_embeddings(table(spark, VECTOR_SCHEMA, rows))
    ) == [(1, 0, 1, True)] * len(rows)
