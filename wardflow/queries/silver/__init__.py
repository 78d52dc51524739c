"""Bronze-to-Silver queries: cleansing, deduplication, enrichment and upserts."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.columns import (
    BRONZE_AUDIT_COLUMNS,
    DISCHARGE_COLUMNS,
    LOADED_AT,
    RECENCY_COLUMNS,
    RECORD_ID,
    SHORT_MERGE_KEY,
    SILVER_LOADED_AT,
)
from wardflow.functions.clock import to_zoned_timestamp, timestamp_ntz_literal
from wardflow.operators.dedup import collapse_duplicates, get_latest_per_key_wide
from wardflow.operators.joins import join_on
from wardflow.plans import cleansing, facilities, profiling
from wardflow.plans.lakehouse import SILVER
from wardflow.plans.silver import (
    load_silver,
    merge_on_equal_keys,
    get_silver_control_entry,
)
from wardflow.queries.extract import (
    LATEST_RUN,
    Extract,
    filter_by_load_time,
    new_lakehouse,
)
from wardflow.settings import CleanseRules
from wardflow.sources.values import create_dataframe

log = logging.getLogger(__name__)

_GATE_RESULT_SCHEMA = (
    "batch_id string, total_rows bigint, duplicate_rows bigint, duplicate_pct double"
)
_BATCH_SCHEMA = """
    batch_id string, batch_date date, extra_columns array<string>, silver_rows bigint, silver_extra_values bigint
"""


def cleanse_discharges(spark: SparkSession, folder: str) -> DataFrame:
    """Cast and standardise raw discharge values. Unparseable values become null."""
    cleansed_df = cleansing.cast_integer_columns(Extract(spark, folder).cleansed())
    return cleansed_df.select(
        RECORD_ID,
        "total_charges",
        "total_costs",
        "length_of_stay",
        "gender",
        *cleansing.INTEGER_COLUMNS,
    )


def cleanse_alternative_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stricter cleansing rules, and flag records whose amounts or length of stay would change."""
    proposed_rules = CleanseRules(
        strict_amounts=True, read_open_stay=False, gender_as_code=True
    )
    return cleansing.compare_rules(Extract(spark, folder).bronze(), proposed_rules)


def dedup_business_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate discharges on all business columns, keeping the latest record and counting its copies."""
    output_columns = ["facility_id", "total_charges", "bronze_batch_id"]
    deduplicated_df = collapse_duplicates(
        Extract(spark, folder).cleansed(),
        DISCHARGE_COLUMNS,
        RECENCY_COLUMNS,
        output_columns,
    )
    return deduplicated_df.select(
        RECORD_ID, *output_columns, "copies", F.col("first_seen").alias("first_loaded")
    )


def merge_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct discharges per facility that the short and long merge keys would each collapse."""
    return profiling.count_key_collisions(Extract(spark, folder).cleansed())


def facility_current_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write each facility's latest version to the Silver facility table, with trimmed values and prefixed columns."""
    lakehouse = new_lakehouse(spark)
    facilities.refresh_dimension(lakehouse, Extract(spark, folder).table("facilities"))
    return lakehouse.facilities().select(
        "facility_id", *facilities.ATTRIBUTE_TYPES, RECORD_ID, "version_count"
    )


def facility_match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For each load, count discharges matched to a facility, and unmatched discharges by reason."""
    extract = Extract(spark, folder)
    return facilities.compute_match_coverage(extract.bronze(), extract.facilities())


def silver_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial Silver load: cleanse discharges, apply quality gates, deduplicate by encounter and enrich."""
    extract = Extract(spark, folder)
    lakehouse = new_lakehouse(spark)
    if extract.has("facilities"):
        facilities.refresh_dimension(lakehouse, extract.table("facilities"))
    load_silver(lakehouse, extract.bronze())
    return lakehouse.silver.read().select(
        RECORD_ID,
        *DISCHARGE_COLUMNS,
        *facilities.ATTRIBUTE_TYPES,
        *BRONZE_AUDIT_COLUMNS,
        to_zoned_timestamp(SILVER_LOADED_AT).alias(SILVER_LOADED_AT),
        "silver_batch_id",
    )


def silver_incremental_merge(
    spark: SparkSession, folder: str, since: datetime = LATEST_RUN
) -> DataFrame:
    """Build Silver from the older loads, upsert rows past its watermark, and return each row's merge action."""
    extract = Extract(spark, folder)
    lakehouse = extract.replay_lakehouse()
    load_silver(lakehouse, extract.bronze(before=since))
    initial_batch_id = get_silver_control_entry(lakehouse).last_batch_id
    load_silver(lakehouse, extract.bronze())
    action = (
        F.when(F.col("silver_batch_id") == initial_batch_id, "kept")
        .when(F.isnotnull("replaced_record_id"), "updated")
        .otherwise("inserted")
    )
    return lakehouse.silver.read().select(
        RECORD_ID,
        action.alias("action"),
        "replaced_record_id",
        "facility_id",
        "discharge_year",
        "age_group",
        "gender",
        "length_of_stay",
        "patient_disposition",
        "payment_typology_1",
        "total_charges",
        "total_costs",
        facilities.DIRECTORY_NAME_COLUMN,
        LOADED_AT,
    )


def silver_merge_six_keys(
    spark: SparkSession, folder: str, since: datetime = LATEST_RUN
) -> DataFrame:
    """Upsert the newer loads on the short merge key, and count the target rows that each source row overwrites."""
    cleansed_df = Extract(spark, folder).cleansed()
    table = new_lakehouse(spark).table(SILVER)
    table.overwrite(
        get_latest_per_key_wide(
            filter_by_load_time(cleansed_df, None, since),
            DISCHARGE_COLUMNS,
            RECENCY_COLUMNS,
        )
    )
    existing_keys_df = (
        table.read()
        .select(*SHORT_MERGE_KEY, F.lit(True).alias("was_stored"))
        .distinct()
    )
    merge_result, dropped_count = merge_on_equal_keys(
        table, filter_by_load_time(cleansed_df, since, None), SHORT_MERGE_KEY
    )
    log.info(
        "dropped %d source rows to leave one per key; %s", dropped_count, merge_result
    )

    record_counts_df = (
        table.read()
        .groupBy(*RECENCY_COLUMNS, *SHORT_MERGE_KEY, "total_charges")
        .agg(F.count("*").alias("copies"))
    )
    action = (
        F.when(F.col(LOADED_AT) < timestamp_ntz_literal(since), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return join_on(
        record_counts_df, existing_keys_df, SHORT_MERGE_KEY, "left", nulls_match=False
    ).select(
        RECORD_ID, action.alias("action"), "copies", "facility_id", "total_charges"
    )
