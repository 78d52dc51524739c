"""Shuffle rows uniformly into evenly sized shards, using only DataFrame functions.

Under a uniform permutation, the row counts sent from each source partition to each target follow a
multivariate hypergeometric distribution (Gustedt, "Randomized permutations in a coarse grained parallel
environment", 2003). This communication matrix is sampled first. Each partition then permutes its rows
and splits them into runs of the sampled lengths, and each target permutes the rows it receives. A target
is a sub-shard (the ``piece`` column), so no task has to process a whole shard and there is no global sort.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.frames import column, content_hash
from wardflow.sources.scratch import pin
from wardflow.sources.values import create_dataframe

# The matrix has one row per partition and about as many columns, so these limits bound the broadcast size.
MIN_PARTITIONS = 256
MAX_PARTITIONS = 1024
MAX_MATRIX_CELLS = 2**22

_ROWS_PER_PARTITION = 100_000
_MIN_SKEWED_ROWS = 2000


def shuffle_into_shards(
    df: DataFrame, shards: int, key: Sequence[str] = ("doc_id",), seed: int = 1
) -> DataFrame:
    """Add or replace the zero-based ``shard`` and ``slot`` (contiguous position within the shard) columns.

    Shard sizes differ by at most one row. All randomness is derived from ``seed`` and row hashes, so
    the result is unaffected by input partitioning or task retries. ``key`` determines the initial hash
    partitioning. Null and duplicate keys are allowed, and each duplicate row gets its own slot. A rerun
    with different partitioning can change the result only if a single key has thousands of rows.
    Empty input produces empty output. The key columns are scanned three times.
    """
    if not 1 <= shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must be from 1 to {MAX_MATRIX_CELLS}, not {shards}")
    row_count = df.count()
    num_partitions = min(
        max(MIN_PARTITIONS, row_count // _ROWS_PER_PARTITION),
        MAX_PARTITIONS,
        MAX_MATRIX_CELLS // shards,
    )
    targets_per_shard = math.ceil(num_partitions / shards)
    target_sizes = np.array(
        [
            _split_evenly(size, targets_per_shard)
            for size in _split_evenly(row_count, shards)
        ]
    )

    partition = F.pmod(F.xxhash64(F.lit(seed), *map(column, key)), num_partitions).cast(
        "int"
    )
    packed_df, counts = _rebalance_partitions(
        df.select(F.struct("*").alias("row"), partition.alias("partition")),
        num_partitions,
    )
    source_sizes = np.array(
        [counts.get(partition_id, 0) for partition_id in range(num_partitions)]
    )
    matrix = sample_communication_matrix(
        source_sizes, target_sizes.ravel(), np.random.default_rng(seed)
    )
    runs = [
        {"partition": partition_id, "ends": matrix[partition_id].cumsum().tolist()}
        for partition_id in counts
    ]

    # Permute row numbers rather than rows, because duplicate rows have the same hash and would stay adjacent.
    numbered_df = packed_df.withColumn(
        "number", _place("partition", content_hash(packed_df, "row"))
    )
    permuted_df = numbered_df.withColumn(
        "place", _place("partition", F.xxhash64(F.lit(seed + 1), "partition", "number"))
    )
    run_ends_df = F.broadcast(
        create_dataframe(df.sparkSession, runs, "partition int, ends array<long>")
    )
    assigned_df = _with_run_index(
        permuted_df.join(run_ends_df, "partition"), target_sizes.size
    ).drop("ends")

    slot_offsets_sql = ", ".join(
        f"{offset}L" for offset in (target_sizes.cumsum(axis=1) - target_sizes).ravel()
    )
    index_in_target = _place(
        "piece", F.xxhash64(F.lit(seed + 2), "partition", "place"), "partition", "place"
    )
    slot = F.get(F.expr(f"array({slot_offsets_sql})"), F.col("piece")) + index_in_target
    sharded_df = assigned_df.withColumns(
        {"shard": F.expr(f"int(piece div {targets_per_shard})"), "slot": slot}
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new directory, partitioned by ``shard`` and sorted by ``slot`` within each file.

    Shards are mostly text, which Zstandard compresses much better than the default Parquet codec.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )


def sample_communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the row count sent from each source partition to each target under a uniform random permutation."""
    matrix = np.zeros((len(source_sizes), len(target_sizes)), np.int64)
    remaining = source_sizes
    for target, target_size in enumerate(target_sizes):
        matrix[:, target] = _sample_hypergeometric(remaining, target_size, rng)
        remaining = remaining - matrix[:, target]
    return matrix


def _sample_hypergeometric(
    group_sizes: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count drawn from each group.

    NumPy's sampler is limited to a billion items. This one selects each item with equal probability,
    then corrects any surplus or shortfall the same way, so all subsets remain equally likely.
    """
    counts = np.zeros_like(group_sizes)
    while shortfall := sample_size - counts.sum():
        pool = group_sizes - counts if shortfall > 0 else counts
        counts = counts + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return counts


def _rebalance_partitions(
    packed_df: DataFrame, num_partitions: int
) -> tuple[DataFrame, dict[int, int]]:
    """Redistribute partitions skewed by hot keys, and return the rows with the row count per ``partition``.

    Duplicate rows differ only in physical position, so the new assignment is materialized before counting.
    """

    def count_by_partition(df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy("partition").count().collect())

    counts = count_by_partition(packed_df)
    skew_threshold = max(_MIN_SKEWED_ROWS, 4 * sum(counts.values()) // num_partitions)
    if not (
        skewed_ids := [
            partition_id
            for partition_id, count in counts.items()
            if count > skew_threshold
        ]
    ):
        return packed_df, counts
    random_id = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), num_partitions
    ).cast("int")
    current_id = F.col("partition")
    rebalanced_df = pin(
        packed_df.withColumn(
            "partition",
            F.when(current_id.isin(skewed_ids), random_id).otherwise(current_id),
        )
    )
    return rebalanced_df, count_by_partition(rebalanced_df)


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _place(partition_column: str, *order_by: Column | str) -> Column:
    return (
        F.row_number().over(Window.partitionBy(partition_column).orderBy(*order_by)) - 1
    )


def _with_run_index(df: DataFrame, num_runs: int) -> DataFrame:
    """Add ``piece``, the number of runs ending at or before each row's ``place``, using binary search."""
    df = df.withColumn("piece", F.lit(0))
    for power in reversed(range((num_runs - 1).bit_length())):
        candidate = F.col("piece") + 2**power
        is_past_run = F.get("ends", candidate - 1) <= F.col("place")
        df = df.withColumn(
            "piece", F.when(is_past_run, candidate).otherwise(F.col("piece"))
        )
    return df
