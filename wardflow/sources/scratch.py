"""Checkpointing and staging of intermediate results on shared storage, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.storage import Location

# Rows are about 20x larger in memory than on disk, so sorting a default-sized split spills.
SMALL_SPLIT_OPTIONS = {"spark.sql.files.maxPartitionBytes": "32m"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wardflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage. Use for narrow results that are read more than once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_in_small_splits(rows: DataFrame) -> DataFrame:
    """Checkpoint like ``pin`` with smaller input splits, for tasks that sort or group every row they scan."""
    with default_options(rows.sparkSession, SMALL_SPLIT_OPTIONS):
        return pin(rows)


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark config defaults without overriding values already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Stage a DataFrame as Parquet in a temporary directory that is deleted on exit.

    Use for wide results: unlike ``pin``, this lets each reader prune the columns it does not need.
    """
    spark = rows.sparkSession
    staging_dir = Location(spark, new_folder(spark, "staged"))
    try:
        rows.write.partitionBy(*partition_by).parquet(
            staging_dir.url, compression="zstd"
        )
        yield spark.read.schema(rows.schema).parquet(staging_dir.url)
    finally:
        staging_dir.file_system.delete(staging_dir.hadoop_path, True)
