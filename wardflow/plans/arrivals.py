"""Analyze how new and late-arriving discharges affect incremental Gold runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.columns import COHORT_KEY, EARLIEST_YEAR, LOADED_AT, MERGE_KEY, RECORD_ID
from wardflow.functions.clock import timestamp_ntz_literal
from wardflow.functions.parsing import whole_number
from wardflow.operators.joins import join_lookup
from wardflow.plans.gold_layout import YEAR
from wardflow.sources.scratch import pin


def get_refresh_scope(cleansed_df: DataFrame, since: datetime) -> DataFrame:
    """Return cohorts with encounters loaded at or after ``since``, and how much history each must recompute."""
    since_ts = timestamp_ntz_literal(since)
    encounters_df = cleansed_df.groupBy(*MERGE_KEY).agg(
        (F.max(LOADED_AT) >= since_ts).alias("is_new"),
        (F.min(LOADED_AT) < since_ts).alias("was_known"),
    )
    cohorts_df = encounters_df.groupBy(*COHORT_KEY).agg(
        F.count_if("is_new").alias("new_rows"),
        F.count("*").alias("history_rows"),
        F.min(F.when(F.col("is_new"), whole_number("discharge_year"))).alias(
            "earliest_new_year"
        ),
        (~F.bool_or("was_known")).alias("is_new_cohort"),
    )
    return cohorts_df.filter("new_rows > 0")


def find_late_encounters(silver_df: DataFrame, current_year: int) -> DataFrame:
    """Return encounters loaded after their cohort already contained a later discharge year.

    Only years from ``EARLIEST_YEAR`` to ``current_year`` are considered. Each encounter is compared with
    an array of its cohort's first load time per year, whose size is bounded by the number of valid years.
    """
    year = whole_number("discharge_year").alias(YEAR)
    encounters_df = silver_df.select(
        RECORD_ID, *COHORT_KEY, year, "bronze_batch_id", LOADED_AT
    )
    encounters_df = pin(
        encounters_df.filter(F.col(YEAR).between(EARLIEST_YEAR, current_year))
    )
    first_seen_df = encounters_df.groupBy(*COHORT_KEY, YEAR).agg(
        F.min(LOADED_AT).alias("first_seen")
    )
    timelines_df = first_seen_df.groupBy(*COHORT_KEY).agg(
        F.collect_list(F.struct(YEAR, "first_seen")).alias("timeline")
    )
    prior_loads = F.filter(
        "timeline", lambda entry: entry["first_seen"] < F.col(LOADED_AT)
    )
    return (
        join_lookup(encounters_df, timelines_df, COHORT_KEY)
        .withColumn("latest_known_year", F.array_max(prior_loads[YEAR]))
        .withColumn("years_late", F.col("latest_known_year") - F.col(YEAR))
        .filter("years_late > 0")
        .drop("timeline", LOADED_AT)
    )
