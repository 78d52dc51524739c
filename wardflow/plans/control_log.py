"""Queries over the control table's update log, which holds a few rows per run."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.clock import timestamp_ntz_literal
from wardflow.plans.control import (
    CONTROL_KEY,
    FAILED,
    SUCCESS,
    WRITE_ORDER,
    filter_after_watermark,
)


def summarize_last_runs(log_df: DataFrame) -> DataFrame:
    """Return each table's latest update, last success time and number of FAILED updates."""
    summary_cols = [
        "watermark_column",
        "watermark_value",
        "last_batch_id",
        "last_batch_record_count",
        "total_record_count",
        "status",
        "last_updated",
    ]
    status = F.col("status")
    summary_df = log_df.groupBy("table_name").agg(
        F.max_by(F.struct(*summary_cols), F.struct(*WRITE_ORDER)).alias("last_write"),
        F.max(F.when(status == SUCCESS, F.col("last_updated"))).alias(
            "last_success_at"
        ),
        F.count_distinct(F.when(status == FAILED, F.col("update_id"))).alias(
            "failed_writes"
        ),
    )
    return summary_df.select(
        "table_name", "last_write.*", "last_success_at", "failed_writes"
    )


def find_regressions(log_df: DataFrame) -> DataFrame:
    """Return successful runs whose watermark or Silver row count decreased since the previous success."""
    update_window = Window.partitionBy(*CONTROL_KEY).orderBy(*WRITE_ORDER)
    successes_df = log_df.filter(F.col("status") == SUCCESS).dropDuplicates(
        ["update_id"]
    )
    lagged_df = successes_df.withColumns(
        {
            "previous_watermark": F.lag("watermark_value").over(update_window),
            "previous_total": F.lag("total_record_count").over(update_window),
        }
    )
    return lagged_df.selectExpr(
        "update_id",
        *CONTROL_KEY,
        "last_updated",
        "watermark_value",
        "previous_watermark",
        "total_record_count",
        "previous_total",
        "(watermark_value < previous_watermark) IS TRUE AS watermark_went_back",
        "(layer = 'silver' AND total_record_count < previous_total) IS TRUE AS count_fell",
    ).filter("watermark_went_back OR count_fell")


def get_last_successful_watermark(
    log_df: DataFrame, table_name: str, column: str
) -> datetime | None:
    """Return the watermark recorded by a table's last successful run."""
    successes_df = log_df.filter(
        (F.col("table_name") == table_name)
        & (F.col("watermark_column") == column)
        & (F.col("status") == SUCCESS)
    )
    return successes_df.agg(
        F.max_by("watermark_value", F.struct(*WRITE_ORDER))
    ).first()[0]


def get_next_batch(
    source_df: DataFrame, column: str, watermark: datetime | None
) -> DataFrame:
    """Return rows after the watermark, adding it as ``old_watermark`` along with the ``new_watermark`` to record."""
    batch_df = filter_after_watermark(source_df, column, watermark)
    new_watermark = batch_df.agg(F.max(column)).first()[0]
    return batch_df.withColumns(
        {
            "old_watermark": timestamp_ntz_literal(watermark),
            "new_watermark": timestamp_ntz_literal(new_watermark),
        }
    )
