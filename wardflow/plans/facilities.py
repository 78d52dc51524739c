"""Build the facility dimension and enrich discharges with its attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.columns import (
    BRONZE_AUDIT_COLUMNS,
    DISCHARGE_COLUMNS,
    FACILITY_COLUMNS,
    LOADED_AT,
    LOADER_COLUMNS,
    RECENCY_COLUMNS,
    RECORD_ID,
    RESCUED_DATA,
)
from wardflow.functions.arithmetic import percent
from wardflow.functions.parsing import whole_number
from wardflow.operators.dedup import get_latest_per_key
from wardflow.operators.joins import join_lookup
from wardflow.operators.reshape import trim_text, add_missing_columns, with_prefix
from wardflow.plans.control import SUCCESS
from wardflow.plans.lakehouse import SILVER_FACILITIES, Lakehouse

PREFIX = "facility_"
DIRECTORY_NAME_COLUMN = "facility_facility_name"

# Attributes that are always present in the dimension. An export may add extra columns.
ATTRIBUTE_TYPES = {
    PREFIX + column: "int" if column == "total_beds" else "string"
    for column in FACILITY_COLUMNS[1:]
}


def get_current_facilities(directory_df: DataFrame) -> DataFrame:
    """Return the latest version of each facility: its ID, ``record_id`` and prefixed attributes."""
    latest_df = get_latest_per_key(
        _normalize_directory(directory_df), ["facility_id"], RECENCY_COLUMNS
    )
    conflicting_columns = [
        column for column in latest_df.columns if PREFIX + column in DISCHARGE_COLUMNS
    ]
    attributes_df = latest_df.withColumn("total_beds", whole_number("total_beds")).drop(
        RESCUED_DATA, *BRONZE_AUDIT_COLUMNS, *conflicting_columns
    )
    return with_prefix(attributes_df, PREFIX, skip=("facility_id", RECORD_ID))


def refresh_dimension(lake: Lakehouse, directory_df: DataFrame) -> None:
    """Rebuild the Silver facility table from the Bronze facility directory, unless it is already up to date."""
    control_entry = lake.control.entry(SILVER_FACILITIES, "silver", LOADED_AT)
    max_loaded_at = directory_df.agg(F.max(LOADED_AT)).first()[0]
    if (
        control_entry.status == SUCCESS
        and max_loaded_at == control_entry.watermark_value
    ):
        return
    with lake.control.track(control_entry) as run:
        version_counts_df = (
            _normalize_directory(directory_df)
            .groupBy("facility_id")
            .agg(F.count_distinct(RECORD_ID).alias("version_count"))
        )
        lake.silver_facilities.overwrite(
            get_current_facilities(directory_df).join(version_counts_df, "facility_id")
        )
        row_count = lake.silver_facilities.read().count()
        run.succeed(max_loaded_at, row_count, row_count)


def enrich_with_facilities(
    df: DataFrame,
    facilities_df: DataFrame | None,
    id_column: str = "facility_id",
    details: Sequence[str] = (),
) -> DataFrame:
    """Add the facility attributes in ``details`` (all by default), with nulls if there is no match or no dimension.

    If an input column has the same name as an attribute, the facility directory's value replaces it.
    """
    if facilities_df is None:
        return add_missing_columns(
            df, {name: ATTRIBUTE_TYPES[name] for name in details or ATTRIBUTE_TYPES}
        )
    lookup_df = (
        facilities_df.select("facility_id", *details)
        if details
        else facilities_df.drop(RECORD_ID, "version_count")
    )
    base_df = df.drop(*(set(df.columns) & set(lookup_df.columns) - {"facility_id"}))
    return join_lookup(
        base_df, lookup_df.withColumnRenamed("facility_id", id_column), [id_column]
    )


def compute_match_coverage(bronze_df: DataFrame, facilities_df: DataFrame) -> DataFrame:
    """Count the discharges enriched with a facility name per batch, and break down the rest by cause."""
    id_counts_df = bronze_df.groupBy("bronze_batch_id", "facility_id").count()
    joined_df = enrich_with_facilities(
        id_counts_df,
        facilities_df.select(
            "facility_id", DIRECTORY_NAME_COLUMN, F.lit(True).alias("listed")
        ),
    )
    is_unmatched = "facility_id IS NOT NULL AND listed IS NULL"
    enriched_count = F.expr(f"sum(if({DIRECTORY_NAME_COLUMN} IS NOT NULL, count, 0))")
    return joined_df.groupBy("bronze_batch_id").agg(
        F.sum("count").alias("total_rows"),
        F.expr("sum(if(facility_id IS NULL, count, 0))").alias("null_id_rows"),
        F.expr(f"sum(if({is_unmatched}, count, 0))").alias("unmatched_rows"),
        F.expr(f"sum(if(listed AND {DIRECTORY_NAME_COLUMN} IS NULL, count, 0))").alias(
            "unnamed_rows"
        ),
        enriched_count.alias("enriched_rows"),
        percent(enriched_count, F.sum("count")).alias("coverage_pct"),
        F.count_if(F.expr(is_unmatched)).alias("unmatched_ids"),
    )


def _normalize_directory(directory_df: DataFrame) -> DataFrame:
    aligned_df = add_missing_columns(
        directory_df, dict.fromkeys(FACILITY_COLUMNS, "string")
    )
    return trim_text(aligned_df, skip=LOADER_COLUMNS).filter(
        F.col("facility_id").isNotNull()
    )
