"""Tests for shuffling into shards: exact shard sizes, contiguous slots and uniform distribution."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import get_query_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, table
from wardflow.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)


def expected_shard_slots(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted((row % num_shards, row // num_shards) for row in range(num_rows))


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark):
    docs = spark.range(8003).toDF("doc_id")
    sharded = shuffle_into_shards(docs, 5)
    assert not re.search(
        "Python|Pandas|Arrow|RDD|SinglePartition", get_query_plan(sharded)
    )
    actual = collect_sorted_rows(sharded)
    assert sorted(row[1:] for row in actual) == expected_shard_slots(8003, 5)
    assert np.abs(np.corrcoef(np.array(actual).T) - np.eye(3)).max() < 0.05
    assert collect_sorted_rows(shuffle_into_shards(docs.repartition(3), 5)) == actual
    assert (
        len(
            set(collect_sorted_rows(shuffle_into_shards(docs, 5, seed=2))) & set(actual)
        )
        < 10
    )


def test_null_and_duplicate_rows_get_unique_slots_and_preserve_columns(spark):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), *[(99, "again")] * 7]
    extra_cols = {
        "Slot": F.lit("old"),
        "row": F.lit(1),
        "piece": F.create_map(F.lit(1), F.lit(2)),
    }
    sharded = shuffle_into_shards(
        table(spark, TEXT_SCHEMA, rows).withColumns(extra_cols), 32
    )
    assert sharded.columns == ["doc_id", "text", "slot", "row", "piece", "shard"]
    assert collect_sorted_rows(sharded, "shard", "slot") == expected_shard_slots(
        len(rows), 32
    )
    assert collect_sorted_rows(sharded, "doc_id", "text", "row") == [
        (*row, 1) for row in rows
    ]


def test_skewed_key_is_distributed_evenly_across_shards(spark):
    sharded = shuffle_into_shards(
        spark.range(9000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id"), 4
    )
    assert collect_sorted_rows(sharded, "shard", "slot") == expected_shard_slots(
        9000, 4
    )
    assert all(
        650 < count < 850
        for _, count in collect_sorted_rows(
            sharded.where("doc_id IS NULL").groupBy("shard").count()
        )
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shuffle_into_shards(table(spark, TEXT_SCHEMA, []), 4).count() == 0
    with pytest.raises(ValueError, match="shards"):
        shuffle_into_shards(table(spark, TEXT_SCHEMA, []), 0)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(100), 2, key=["id"]), str(tmp_path / "shards")
    )
    slots = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=1/*.parquet")
    ]
    assert all(file_slots == sorted(file_slots) for file_slots in slots)
    assert sorted(slot for file_slots in slots for slot in file_slots) == list(
        range(50)
    )


def test_shards_are_compressed_with_zstandard(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(10), 2, key=["id"]), str(tmp_path / "shards")
    )
    files = tmp_path.glob("shards/*/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_communication_matrix_follows_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    histogram = Counter(
        sample_communication_matrix(np.array([3, 3]), np.array([3, 2, 1]), rng)[0, 0]
        for _ in range(4000)
    )
    assert [histogram[count] / 4000 for count in range(4)] == pytest.approx(
        [0.05, 0.45, 0.45, 0.05], abs=0.025
    )


def test_communication_matrix_sums_are_exact_for_a_trillion_rows():
    row_sums = np.array([0, 10**12 - 7, 7])
    col_sums = np.full(4, 10**12 // 4)
    matrix = sample_communication_matrix(row_sums, col_sums, np.random.default_rng(2))
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        row_sums.tolist(),
        col_sums.tolist(),
    )
