"""Tests for the shared skew-handling helpers that avoid processing a large group in a single task."""

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from wardflow.llm.frames import with_prefix_sum
from wardflow.llm.sampling import bounded_sample, collect_examples
from wardflow.llm.tiles import map_tiles


def test_tiles_are_bounded_and_cover_each_pair_in_a_group_once(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    def generate_pairs(tiles):
        nodes = tiles["node"]
        sizes = np.diff(tiles.starts, append=len(tiles.rows))
        pairs = [
            sorted(nodes[[i, j]])
            for i in range(len(nodes))
            for j in range(tiles.first_partner[i], tiles.end[i])
        ]
        left, right = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.record_batch(
            {"a": left, "b": right, "largest": np.full(len(pairs), sizes.max())}
        )

    members = spark.range(300).selectExpr(
        "id AS node", "if(id < 100, -1, id div 4) AS group"
    )
    actual = collect_sorted_rows(
        map_tiles(members, 10, generate_pairs, "a long, b long, largest long")
    )
    assert [row[:2] for row in actual] == [
        (a, b) for a, b in combinations(range(300), 2) if b < 100 or a // 4 == b // 4
    ]
    assert max(row[2] for row in actual) < 40


def test_prefix_sum_carries_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(900).selectExpr("id", "if(id < 600, NULL, 'small') AS source")
    summed_df = with_prefix_sum(df, ["source"], [F.col("id")], "id", "before")
    expected = [
        *accumulate(range(599), initial=0),
        *accumulate(range(600, 899), initial=0),
    ]
    assert [
        prefix_sum for _, prefix_sum in collect_sorted_rows(summed_df, "id", "before")
    ] == expected


def test_sample_is_bounded_keeps_rare_strata_and_is_independent_of_partitioning(spark):
    input_df = spark.range(3000).selectExpr(
        "repeat(string(id + 1000), 5) AS text", "if(id < 5, 'rare', 'usual') AS label"
    )
    samples = [
        bounded_sample(df, 100, 1, F.col("label"))
        for df in (input_df, input_df.repartition(3))
    ]
    assert collect_sorted_rows(samples[0].groupBy("label").count()) == [
        ("rare", 5),
        ("usual", 50),
    ]
    first, second = (
        collect_examples(sample, max_bytes=410, seed=1) for sample in samples
    )
    assert first == second
    assert len(first[0]) == 20
