"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.keys import quoted
from wardflow.operators.joins import join_lookup
from wardflow.sources.scratch import pin


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {existing.lower() for existing in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    fields = df.schema[struct_column].dataType.names
    return df.drop(*fields).select("*", f"{struct_column}.*").drop(struct_column)


def deterministic_uniform(seed: int, *key_columns: Column) -> Column:
    """Return a hash-based pseudorandom number in the open interval (0, 1) that is stable across task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 12) + 0.5
    ) / float(2**52)


def content_hash(df: DataFrame, name: str) -> Column:
    """Hash a column of any type. Spark cannot hash maps, so types that contain one are cast to string first."""
    has_map = "map<" in df.schema[name].dataType.simpleString()
    return F.xxhash64(column(name).cast("string") if has_map else column(name))


def with_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    value_column: str,
    name: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_column`` per group, without shuffling a whole group into one task.

    Rows are range-partitioned by group and sort key. Only the partition totals are summed across a whole group.
    """
    partitioned_df = pin(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_key = [*group_by, "_range"]

    def prefix_sum(partition_by: Sequence[str], *sort_columns: Column | str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(value_column).over(window))

    totals_df = partitioned_df.groupBy(*range_key).agg(
        F.sum(value_column).alias(value_column)
    )
    offsets_df = totals_df.select(
        *range_key, prefix_sum(group_by, "_range").alias("_opening")
    )
    result_df = join_lookup(partitioned_df, offsets_df, range_key).withColumn(
        name, F.col("_opening") + prefix_sum(range_key, *order_by)
    )
    return result_df.drop("_range", "_opening")
