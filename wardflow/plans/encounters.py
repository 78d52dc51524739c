"""Gold encounters: one typed row per bill with defaults applied, before cohort measures are added."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.columns import (
    DISCHARGE_COLUMNS,
    LOADED_AT,
    RECENCY_COLUMNS,
    RECORD_ID,
    SILVER_LOADED_AT,
    UNKNOWN,
)
from wardflow.functions.keys import patient_id
from wardflow.functions.parsing import whole_number
from wardflow.operators.dedup import get_latest_per_key_wide
from wardflow.operators.reshape import get_existing_columns, add_missing_columns
from wardflow.plans import gold_layout as gold
from wardflow.sources.table import NULL_PARTITION

# Silver-to-Gold name mapping for columns that are renamed without conversion.
GOLD_COLUMN_MAP = {
    "facility_id": gold.FACILITY,
    "facility_name": gold.FACILITY_NAME,
    "health_service_area": gold.SERVICE_AREA,
    "hospital_county": "current_encounter_hospital_county",
    "age_group": gold.AGE,
    "zip_code_3_digits": "patient_zip_code_3_digits",
    "gender": gold.GENDER,
    "race": gold.RACE,
    "ethnicity": "patient_ethnicity",
    "length_of_stay": gold.STAY,
    "type_of_admission": gold.ADMISSION,
    "patient_disposition": gold.DISPOSITION,
    "ccs_diagnosis_description": gold.DIAGNOSIS,
    "ccs_procedure_description": gold.PROCEDURE,
    "apr_drg_description": gold.DRG,
    "apr_mdc_description": "current_encounter_mdc_desc",
    "apr_severity_of_illness_description": gold.SEVERITY,
    "apr_risk_of_mortality": gold.MORTALITY_RISK,
    "apr_medical_surgical_description": "current_encounter_med_surg_type",
    "payment_typology_1": gold.PAYER,
    "payment_typology_2": "current_encounter_secondary_payer",
    "payment_typology_3": "current_encounter_tertiary_payer",
    "emergency_department_indicator": "encounter_ed_indicator",
    "total_charges": gold.CHARGES,
    "total_costs": gold.COSTS,
    "abortion_edit_indicator": "abortion_indicator",
}

# Silver-to-Gold name mapping for string columns that are parsed as integers.
_INTEGER_COLUMN_MAP = {
    "operating_certificate_number": "current_encounter_cert_number",
    "discharge_year": gold.YEAR,
    "ccs_diagnosis_code": gold.DIAGNOSIS_CODE,
    "ccs_procedure_code": gold.PROCEDURE_CODE,
    "apr_drg_code": gold.DRG_CODE,
    "apr_mdc_code": "current_encounter_mdc_code",
    "apr_severity_of_illness_code": gold.SEVERITY_CODE,
    "birth_weight": "birth_weight",
}

# Default values that replace nulls in Gold.
_DEFAULTS = {
    gold.RACE: UNKNOWN,
    "patient_ethnicity": UNKNOWN,
    gold.PAYER: UNKNOWN,
    gold.CHARGES: 0.0,
    gold.COSTS: 0.0,
    gold.STAY: 0,
}

# Deduplication key that identifies a bill. Year and certificate number are compared as strings.
BILL_KEY = (
    gold.FACILITY,
    "operating_certificate_number",
    "discharge_year",
    gold.AGE,
    gold.GENDER,
    gold.RACE,
    "patient_ethnicity",
    gold.DIAGNOSIS_CODE,
    gold.PROCEDURE_CODE,
    gold.CHARGES,
    gold.COSTS,
    gold.STAY,
)

QUALITY_SCORES = (40, 60, 80, 100)

_QUALITY_SCORE = f"""
    CASE
        WHEN {gold.FACILITY} IS NULL THEN 40
        WHEN {gold.CHARGES} > 0 AND {gold.COSTS} > 0 AND {gold.STAY} >= 0 THEN 100
        WHEN {gold.CHARGES} > 0 OR {gold.COSTS} > 0 THEN 80
        ELSE 60
    END
"""

_SILVER_TYPES = dict.fromkeys(DISCHARGE_COLUMNS, "string") | {
    "length_of_stay": "int",
    "total_charges": "double",
    "total_costs": "double",
}


def encounters(silver_df: DataFrame) -> DataFrame:
    """Return the latest Silver record for each bill, with Gold column names and a data quality score."""
    bills_df = get_latest_per_key_wide(
        to_gold_schema(silver_df), BILL_KEY, RECENCY_COLUMNS
    ).selectExpr(
        *get_existing_columns(silver_df, [RECORD_ID, LOADED_AT, SILVER_LOADED_AT]),
        gold.PATIENT,
        *GOLD_COLUMN_MAP.values(),
        *_INTEGER_COLUMN_MAP.values(),
        *gold.REPORTED_FLAGS.values(),
        f"{_QUALITY_SCORE} AS data_quality_score",
    )
    return bills_df.withColumn(gold.AGE_PARTITION, age_partition(F.col(gold.AGE)))


def to_gold_schema(cleansed_df: DataFrame) -> DataFrame:
    """Apply Gold column names, types and defaults to cleansed rows, without deduplicating."""
    derived_exprs = {
        gold.PATIENT: patient_id(),
        **{
            gold_col: whole_number(silver_col)
            for silver_col, gold_col in _INTEGER_COLUMN_MAP.items()
        },
    }
    renamed_df = (
        add_missing_columns(cleansed_df, _SILVER_TYPES)
        .withColumns(derived_exprs)
        .withColumnsRenamed(GOLD_COLUMN_MAP)
    )
    flag_exprs = {
        flag: F.isnotnull(column) for column, flag in gold.REPORTED_FLAGS.items()
    }
    return renamed_df.withColumns(flag_exprs).fillna(_DEFAULTS)


def to_gold_names(silver_columns: Sequence[str]) -> list[str]:
    return [GOLD_COLUMN_MAP[column] for column in silver_columns]


def reported_value(column: str) -> Column:
    """Return the hospital-reported charges, costs, length of stay or payer, or null where a default was applied."""
    return F.expr(f"CASE WHEN {gold.REPORTED_FLAGS[column]} THEN {column} END")


def age_partition(age_group: Column) -> Column:
    """Return an age group's Gold partition value: the string itself if path-safe, otherwise its SHA-256 digest.

    Each age group gets its own partition. Only strings that Spark reads back as a null partition value
    share the null partition.
    """
    is_path_safe = age_group.rlike(
        r"\A[A-Za-z0-9]([A-Za-z0-9 +-]{0,38}[A-Za-z0-9+])?\z"
    )
    digest = F.concat(F.lit("~"), F.sha2(age_group, 256))
    return F.when(is_path_safe, age_group).when(
        ~age_group.isin("", NULL_PARTITION), digest
    )
