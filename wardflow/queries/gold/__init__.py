"""Silver-to-Gold queries: encounters, cohort history, and Gold table maintenance."""

from datetime import datetime
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.columns import COHORT_KEY, LOADED_AT, RECORD_ID, SILVER_LOADED_AT
from wardflow.functions.arithmetic import total
from wardflow.functions.clock import to_zoned_timestamp, timestamp_ntz_literal
from wardflow.operators.code_lists import repartition_with_encoding
from wardflow.operators.merge import delete_from
from wardflow.operators.places import summarise_with_preaggregation
from wardflow.plans import arrivals, cohorts
from wardflow.plans import gold_layout as gold
from wardflow.plans.encounters import encounters
from wardflow.plans.lakehouse import GOLD
from wardflow.queries.extract import (
    CURRENT_YEAR,
    FEBRUARY,
    LATEST_RUN,
    MARCH,
    Extract,
    filter_by_load_time,
    new_lakehouse,
)
from wardflow.sources.scratch import pin, staged
from wardflow.sources.table import source_file_path

_KEY_NAMES = dict(zip(gold.COHORT, COHORT_KEY, strict=True))
_BY_YEAR_AND_AGE = (gold.YEAR, gold.AGE_PARTITION)


def gold_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per bill, with typed codes, defaults for missing values, a patient ID and a quality score."""
    encounters_df = Extract(spark, folder).encounters()
    return encounters_df.select(
        RECORD_ID,
        gold.PATIENT,
        gold.AGE,
        gold.GENDER,
        gold.RACE,
        "patient_ethnicity",
        "patient_zip_code_3_digits",
        gold.YEAR,
        gold.STAY,
        gold.FACILITY,
        "current_encounter_cert_number",
        gold.DIAGNOSIS_CODE,
        gold.PROCEDURE_CODE,
        gold.DRG_CODE,
        "current_encounter_mdc_code",
        gold.SEVERITY_CODE,
        gold.CHARGES,
        gold.COSTS,
        gold.PAYER,
        "birth_weight",
        "data_quality_score",
    )


def cohort_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number each cohort's encounters chronologically, with running totals of length of stay, charges and costs."""
    value_columns = [gold.STAY, gold.CHARGES, gold.COSTS]
    encounters_df = pin(
        Extract(spark, folder)
        .encounters()
        .select(RECORD_ID, *gold.COHORT, gold.YEAR, *value_columns)
    )
    running_totals_df = (
        cohorts.with_running_totals(encounters_df)
        .drop(*value_columns)
        .withColumnsRenamed(_KEY_NAMES)
    )
    return running_totals_df.withColumn(gold.SEQUENCE, F.col(gold.SEQUENCE).cast("int"))


def cohort_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's lifetime encounter count, charges, costs, margin and averages."""
    measures = [
        "total_lifetime_encounters",
        "lifetime_total_charges",
        "lifetime_total_costs",
        "lifetime_gross_margin",
        "avg_charge_per_encounter",
        "avg_cost_per_encounter",
        "avg_patient_length_of_stay",
    ]
    return cohorts.per_cohort(Extract(spark, folder).encounters(), measures)


def cohort_most_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's first payer and latest diagnosis, procedure, DRG, facility and outcome as of each year."""
    measures = [
        "most_recent_diagnosis",
        "most_recent_diagnosis_code",
        "most_recent_procedure",
        "most_recent_procedure_code",
        "most_recent_drg_description",
        "most_recent_drg_code",
        "most_recent_facility_name",
        "most_recent_facility_id",
        "most_recent_disposition",
        "most_frequent_payer",
    ]
    yearly_df = summarise_with_preaggregation(
        Extract(spark, folder).encounters(),
        lambda df: cohorts.aggregate_cohort_cells(df, measures),
    )
    return yearly_df.drop("encounters").withColumnsRenamed(_KEY_NAMES)


def cohort_clinical_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's highest severity and mortality risk, emergency use and distinct diagnosis count."""
    measures = [
        "highest_severity_ever",
        "highest_mortality_risk_ever",
        "emergency_encounter_count",
        "ed_visit_count",
        "unique_diagnoses_count",
        "unique_facilities_visited",
    ]
    return summarise_with_preaggregation(
        Extract(spark, folder).encounters(), lambda df: cohorts.per_cohort(df, measures)
    )


def cohort_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's home discharges, skilled nursing and hospital transfers, and mortality flag."""
    measures = [
        "total_lifetime_encounters",
        "home_discharge_count",
        "snf_transfer_count",
        "hospital_transfer_count",
        "home_discharge_rate",
        "ever_expired",
    ]
    return cohorts.per_cohort(Extract(spark, folder).encounters(), measures)


def cohort_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's first payer, most frequent payer and payer count."""
    return cohorts.compute_payer_profile(
        Extract(spark, folder).encounters()
    ).withColumnsRenamed(_KEY_NAMES)


def affected_cohorts(
    spark: SparkSession, folder: str, since: datetime = LATEST_RUN
) -> DataFrame:
    """Return the cohorts with new encounters, and how much history an incremental run must recompute for each."""
    return arrivals.get_refresh_scope(Extract(spark, folder).cleansed(), since)


def late_arrivals(
    spark: SparkSession, folder: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Find late-arriving encounters, which reorder a cohort's history because later years were already loaded."""
    return arrivals.find_late_encounters(Extract(spark, folder).silver(), current_year)


def gold_delete_patients(
    spark: SparkSession, folder: str, since: datetime = LATEST_RUN
) -> DataFrame:
    """Delete all Gold rows for patients with a new encounter, and report the deletions per facility.

    ``deleted_outside_scope`` counts rows deleted from cohorts that have no new encounter. A refresh would
    not restore those rows, which is why refreshes delete by cohort rather than by patient.
    """
    table = new_lakehouse(spark).table(GOLD, _BY_YEAR_AND_AGE)
    table.overwrite(
        repartition_with_encoding(
            Extract(spark, folder).encounters(), table.partition_by, gold.LABEL_GROUPS
        )
    )
    snapshot_df = table.read()
    delete_from(table, filter_by_load_time(snapshot_df, since, None), [gold.PATIENT])

    is_new = F.col(LOADED_AT) >= timestamp_ntz_literal(since)
    before_df = snapshot_df.select(
        *gold.COHORT, F.lit(True).alias("before"), is_new.alias("is_new")
    )
    after_df = table.read().select(
        *gold.COHORT, F.lit(False).alias("before"), gold.CHARGES
    )
    combined_df = before_df.unionByName(after_df, allowMissingColumns=True)
    cohort_totals_df = combined_df.groupBy(*gold.COHORT).agg(
        F.count_if("before").alias("held"),
        F.count_if(~F.col("before")).alias("left"),
        total(gold.CHARGES).alias("charges"),
        F.bool_or("is_new").alias("in_scope"),
    )
    deleted_count = F.col("held") - F.col("left")
    return cohort_totals_df.groupBy(F.col(gold.FACILITY).alias("facility_id")).agg(
        F.sum("held").alias("rows_before"),
        F.sum(deleted_count).alias("rows_deleted"),
        F.sum("left").alias("rows_left"),
        total("charges").alias("charges_left"),
        F.sum(F.when(F.col("in_scope"), 0).otherwise(deleted_count)).alias(
            "deleted_outside_scope"
        ),
    )


def _silver_as_of(extract: Extract, as_of: datetime | None) -> DataFrame:
    """Return a point-in-time Silver snapshot, assuming each load reached Silver immediately."""
    return extract.silver(before=as_of).withColumn(SILVER_LOADED_AT, F.col(LOADED_AT))
