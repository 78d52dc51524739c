"""Jobs covering ingestion of landed CSV files into Bronze."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.columns import (
    BRONZE_SCHEMA,
    DISCHARGE_COLUMNS,
    FACILITY_COLUMNS,
    LOADED_AT,
)
from wardflow.functions.clock import to_zoned_timestamp, timestamp_ntz_literal
from wardflow.operators.reshape import add_missing_columns
from wardflow.plans import profiling
from wardflow.queries.extract import Extract, new_lakehouse
from wardflow.sources.landing import unpack
from wardflow.sources.scratch import new_folder
from wardflow.sources.values import create_dataframe
from wardflow.streaming.ingest import ingest_new_files

SECOND_DELIVERY_DATE = datetime(2026, 4, 4)


def bronze_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Bronze batch's row count, file count, watermark, cumulative table size and oversized flag."""
    return profiling.compute_load_sizes(Extract(spark, folder).bronze())


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw discharge column for missing, padded, overlong and inconsistent values."""
    return profiling.profile_columns(Extract(spark, folder).bronze())
