"""Bronze data profiling: batch sizes, column statistics and merge key collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.columns import (
    DISCHARGE_COLUMNS,
    LOADED_AT,
    MERGE_KEY,
    RESCUED_DATA,
    SHORT_MERGE_KEY,
)
from wardflow.functions.arithmetic import percent, total
from wardflow.functions.keys import fingerprint
from wardflow.functions.parsing import amount, whole_number
from wardflow.plans.bronze import sent_columns

# Maximum expected size of a daily batch, as a percentage of the table's rows.
MAX_BATCH_SHARE_PCT = 20


def compute_load_sizes(bronze_df: DataFrame) -> DataFrame:
    """Compute each batch's row count, file count, watermark and cumulative table size, and flag oversized batches."""
    batches_df = bronze_df.groupBy("bronze_batch_id").agg(
        F.count("*").alias("batch_record_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.max(LOADED_AT).alias("watermark_value"),
    )
    cumulative_window = Window.orderBy("watermark_value", "bronze_batch_id")
    return (
        batches_df.withColumn(
            "total_record_count", F.sum("batch_record_count").over(cumulative_window)
        )
        .withColumn("share_pct", percent("batch_record_count", "total_record_count"))
        .withColumn("oversized", F.col("share_pct") > MAX_BATCH_SHARE_PCT)
    )


def compute_file_totals(bronze_df: DataFrame) -> DataFrame:
    """Compute control totals per loaded file for reconciliation against the sender's reported totals."""
    grouped_by_file = bronze_df.withColumn("charges", amount("total_charges")).groupBy(
        "source_file"
    )
    return grouped_by_file.agg(
        F.count("*").alias("record_count"),
        F.count(RESCUED_DATA).alias("rescued_count"),
        F.count_distinct("facility_id").alias("facility_count"),
        F.when(F.count("charges") > 0, total("charges")).alias("total_charges"),
    )


def compute_column_completeness(bronze_df: DataFrame) -> DataFrame:
    """Count the null and non-null values in each source file column."""
    columns = sent_columns(bronze_df)
    counts_df = bronze_df.agg(
        F.count("*").alias("rows"),
        F.array(*map(F.count, columns.values())).alias("filled"),
    )
    exploded_df = counts_df.select(
        "rows", F.explode(F.map_from_arrays(F.lit(list(columns)), "filled"))
    )
    return exploded_df.selectExpr(
        "key AS column_name", "value AS filled_rows", "rows - value AS null_rows"
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str] = DISCHARGE_COLUMNS
) -> DataFrame:
    """Profile string columns in one scan. Values are counted first, so each distinct value is evaluated once."""
    value_counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    value, trimmed = F.col("value"), F.trim("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-F.col("count"), value)))
    return value_counts_df.groupBy("column_name").agg(
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(trimmed == "").alias("blank_rows"),
        count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_rows"),
        count_rows_where(whole_number("value").isNotNull()).alias("whole_number_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.max(F.when(value.isNotNull(), F.col("count")).otherwise(0)).alias("top_rows"),
    )


def count_key_collisions(
    cleansed_df: DataFrame,
    long_key: Sequence[str] = MERGE_KEY,
    short_key: Sequence[str] = SHORT_MERGE_KEY,
) -> DataFrame:
    """Compare the cardinality of two merge keys with the number of distinct discharges per facility."""

    def build_key_struct(key_columns: Sequence[str], is_long: bool) -> Column:
        has_null = F.expr(" OR ".join(f"{column} IS NULL" for column in key_columns))
        return F.struct(
            F.lit(is_long).alias("is_long"),
            fingerprint(key_columns).alias("key"),
            has_null.alias("has_null"),
        )

    key_structs = F.array(
        build_key_struct(long_key, is_long=True),
        build_key_struct(short_key, is_long=False),
    )
    distinct_df = cleansed_df.groupBy(
        "facility_id", fingerprint(DISCHARGE_COLUMNS), key_structs.alias("keys")
    ).count()
    key_counts_df = (
        distinct_df.select("facility_id", "count", F.inline("keys"))
        .groupBy("facility_id", "is_long", "key", "has_null")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("members"))
    )
    return key_counts_df.groupBy("facility_id").agg(
        F.expr("sum(if(is_long, rows, 0)) AS total_rows"),
        F.expr("sum(if(is_long, members, 0)) AS distinct_rows"),
        F.expr("count_if(is_long) AS long_keys"),
        F.expr("count_if(NOT is_long) AS short_keys"),
        F.expr("max(if(is_long, 0, members)) AS largest_short_group"),
        F.expr("sum(if(is_long AND has_null, rows, 0)) AS null_long_key_rows"),
        F.expr("sum(if(NOT is_long AND has_null, rows, 0)) AS null_short_key_rows"),
    )
