"""Jobs for the daily run and the control table that tracks its incremental load state."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.columns import BRONZE_SCHEMA, LOADED_AT, RECORD_ID
from wardflow.functions.arithmetic import total
from wardflow.functions.clock import timestamp_ntz_literal
from wardflow.operators.joins import join_on
from wardflow.operators.reshape import get_existing_columns
from wardflow.plans import control_log
from wardflow.plans import gold_layout as gold
from wardflow.plans.facilities import DIRECTORY_NAME_COLUMN
from wardflow.plans.lakehouse import BRONZE, GOLD, SILVER
from wardflow.plans.silver import get_silver_control_entry
from wardflow.queries.extract import (
    LATEST_RUN,
    Extract,
    filter_by_load_time,
    new_lakehouse,
)
from wardflow.settings import GateThresholds
from wardflow.sources.scratch import pin


def control_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the control update log into an empty control table; each update replaces the entire row."""
    control_table = new_lakehouse(spark).control
    control_table.apply(Extract(spark, folder).table("control_updates"))
    return control_table.read()


def last_batch_info(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the latest run and the last success time of each tracked table."""
    return control_log.summarize_last_runs(
        Extract(spark, folder).table("control_updates")
    )


def control_regression_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful runs where the watermark regressed or the Silver row count decreased."""
    return control_log.find_regressions(Extract(spark, folder).table("control_updates"))


def watermark_incremental_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Bronze rows that were loaded after the watermark of the last successful Silver run."""
    extract = Extract(spark, folder)
    watermark = control_log.get_last_successful_watermark(
        extract.table("control_updates"), SILVER, LOADED_AT
    )
    bronze_df = extract.bronze().select(
        RECORD_ID, "facility_id", "discharge_year", "bronze_batch_id", LOADED_AT
    )
    return control_log.get_next_batch(bronze_df, LOADED_AT, watermark)


def _layer_totals(
    layer: str, df: DataFrame, status: str | None, watermark: datetime | None
) -> DataFrame:
    grouped_by_facility = df.toDF("facility_id", "charges", "name").groupBy(
        F.lit(layer).alias("layer"), "facility_id"
    )
    return grouped_by_facility.agg(
        F.count("*").alias("row_count"),
        total("charges").alias("total_charges"),
        F.count("name").alias("enriched_rows"),
        F.lit(status).alias("status"),
        timestamp_ntz_literal(watermark).alias("source_watermark"),
    )
