"""Streaming jobs that replay the Bronze history out of order, with a stop and restart partway through."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardflow.columns import AMOUNT_COLUMNS, CRITICAL_COLUMNS, LOADED_AT, RECORD_ID
from wardflow.plans.facilities import DIRECTORY_NAME_COLUMN
from wardflow.plans.lakehouse import Lakehouse
from wardflow.queries.extract import (
    FEBRUARY,
    MARCH,
    Extract,
    filter_by_load_time,
    new_lakehouse,
)
from wardflow.sources.scratch import new_folder
from wardflow.sources.storage import Location
from wardflow.streaming import cohorts, monitor
