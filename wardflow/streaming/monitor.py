"""Monitor a stream of Bronze rows for facilities that exceed the null or negative-amount thresholds."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.columns import LOADED_AT
from wardflow.operators.merge import upsert_small_table
from wardflow.operators.reshape import alias_columns
from wardflow.plans.cleansing import cleanse
from wardflow.plans.gates import negative_counts, null_counts
from wardflow.plans.lakehouse import Lakehouse
from wardflow.settings import GateThresholds
from wardflow.sources.scratch import pin
from wardflow.streaming.feed import BronzeFeed, catch_up

log = logging.getLogger(__name__)

DAILY_QUALITY = "daily_quality"
_KEY = ("load_date", "facility_id")


def aggregate_daily_defects(
    cleansed_df: DataFrame, thresholds: GateThresholds
) -> DataFrame:
    """Count defects per load date and facility, setting ``alert`` when a threshold is exceeded.

    Supports both batch and streaming DataFrames.
    """
    counts_by_column = negative_counts(cleansed_df, thresholds)
    negative_aggs = {
        f"negative_{column.removeprefix('total_')}": count
        for column, count in counts_by_column.items()
    }
    counts_df = cleansed_df.groupBy(
        F.col(LOADED_AT).cast("date").alias("load_date"), "facility_id"
    ).agg(
        F.count("*").alias("total_rows"),
        F.array_max(
            F.array(F.lit(0), *null_counts(cleansed_df, thresholds).values())
        ).alias("max_null_rows"),
        *alias_columns(negative_aggs),
    )
    num_rows = F.col("total_rows")
    max_negatives = F.array_max(F.array(F.lit(0), *negative_aggs))
    null_alert = F.col("max_null_rows") * 100 > num_rows * thresholds.max_null_pct
    return counts_df.withColumn(
        "alert",
        null_alert | (max_negatives * 100 > num_rows * thresholds.max_negative_pct),
    )


def monitor_quality(lake: Lakehouse, feed: BronzeFeed) -> None:
    """Update the daily quality table with new rows from the feed, and log a warning if there are alerts.

    Counts are held in streaming state, one row per facility and day. There is no watermark, so late
    rows are never dropped. Each micro-batch upserts the changed totals, so replays are idempotent.
    """

    def upsert_totals(totals_df: DataFrame) -> None:
        totals_df = pin(totals_df)
        upsert_small_table(lake.table(DAILY_QUALITY), totals_df, _KEY)
        if num_alerts := totals_df.filter("alert").count():
            log.warning(
                "%d facility days exceed the gate limits; see %s",
                num_alerts,
                lake.table(DAILY_QUALITY).path,
            )

    defects_df = aggregate_daily_defects(
        cleanse(feed.stream(lake.spark), lake.settings.cleansing), lake.settings.gates
    )
    catch_up(defects_df, lake.checkpoint(DAILY_QUALITY), upsert_totals, mode="update")
