"""Build DataFrames from driver-side values, such as a single control row."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame. Unlike ``createDataFrame``, reading it starts no Python workers."""
    rows_json = json.dumps(list(rows), default=datetime.isoformat)
    df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )
    return df if rows else df.filter("false")
