"""Column definitions for the Gold table."""

from wardflow.columns import FACILITY_BUCKET, LOADED_AT, SILVER_LOADED_AT

PATIENT = "patient_surrogate_id"
FACILITY = "current_encounter_facility_id"
FACILITY_NAME = "current_encounter_facility_name"
SERVICE_AREA = "current_encounter_service_area"
AGE = "patient_age_group"
GENDER = "patient_gender"
RACE = "patient_race"
YEAR = "encounter_discharge_year"
SEQUENCE = "encounter_sequence_number"
ADMISSION = "encounter_admission_type"
STAY = "encounter_length_of_stay"
CHARGES = "current_encounter_charges"
COSTS = "current_encounter_costs"
PAYER = "current_encounter_primary_payer"
DISPOSITION = "current_encounter_disposition"
DIAGNOSIS_CODE = "current_encounter_diagnosis_code"
DIAGNOSIS = "current_encounter_diagnosis_desc"
PROCEDURE_CODE = "current_encounter_procedure_code"
PROCEDURE = "current_encounter_procedure_desc"
DRG_CODE = "current_encounter_drg_code"
DRG = "current_encounter_drg_desc"
SEVERITY_CODE = "current_encounter_severity_code"
SEVERITY = "current_encounter_severity_desc"
MORTALITY_RISK = "current_encounter_mortality_risk"

COHORT = (FACILITY, AGE, GENDER)

# Discharges have a year but no date, so the record ID is the tiebreaker within a year.
COHORT_ORDER = (YEAR, "record_id")

# The age group, sanitized for use in partition paths. The original value is kept in the data files.
AGE_PARTITION = "age_group_partition"
GOLD_PARTITIONS = (YEAR, AGE_PARTITION, FACILITY_BUCKET)

# Gold fills missing values in these columns with defaults; the flags distinguish reported values from defaults.
REPORTED_FLAGS = {
    CHARGES: "charges_reported",
    COSTS: "costs_reported",
    STAY: "stay_reported",
    PAYER: "payer_reported",
}

# Groups of correlated encounter columns, each with low combined cardinality.
LABEL_GROUPS = (
    (PATIENT, RACE, "patient_ethnicity", "patient_zip_code_3_digits", AGE, GENDER),
    (
        FACILITY,
        FACILITY_NAME,
        SERVICE_AREA,
        "current_encounter_hospital_county",
        "current_encounter_cert_number",
    ),
    (DIAGNOSIS_CODE, DIAGNOSIS),
    (PROCEDURE_CODE, PROCEDURE),
    (DRG_CODE, DRG, "current_encounter_mdc_code", "current_encounter_mdc_desc"),
    (
        SEVERITY_CODE,
        SEVERITY,
        MORTALITY_RISK,
        "current_encounter_med_surg_type",
        ADMISSION,
        "encounter_ed_indicator",
    ),
    (PAYER, "current_encounter_secondary_payer", "current_encounter_tertiary_payer"),
    (DISPOSITION, "abortion_indicator", "data_quality_score", *REPORTED_FLAGS.values()),
    (LOADED_AT, SILVER_LOADED_AT),
)

# The columns that dashboards read, in their published order.
PUBLISHED_COLUMNS = tuple("""
    patient_surrogate_id patient_age_group patient_gender patient_race patient_ethnicity patient_zip_code_3_digits

    encounter_sequence_number total_lifetime_encounters encounter_discharge_year encounter_admission_type
    encounter_length_of_stay cumulative_length_of_stay avg_patient_length_of_stay encounter_ed_indicator
    emergency_encounter_count ed_visit_count

    current_encounter_facility_id current_encounter_facility_name current_encounter_hospital_county
    current_encounter_service_area current_encounter_cert_number

    facility_name_enriched facility_type facility_county facility_service_area facility_ownership facility_total_beds
    facility_description facility_address facility_city facility_state facility_zip_code facility_phone
    most_recent_facility_id most_recent_facility_name unique_facilities_visited

    current_encounter_diagnosis_code current_encounter_diagnosis_desc most_recent_diagnosis_code most_recent_diagnosis
    unique_diagnoses_count current_encounter_drg_code current_encounter_drg_desc most_recent_drg_code
    most_recent_drg_description current_encounter_mdc_code current_encounter_mdc_desc
    current_encounter_procedure_code current_encounter_procedure_desc most_recent_procedure_code most_recent_procedure

    current_encounter_severity_code current_encounter_severity_desc highest_severity_ever
    current_encounter_mortality_risk highest_mortality_risk_ever current_encounter_med_surg_type

    current_encounter_charges current_encounter_costs cumulative_charges cumulative_costs lifetime_total_charges
    lifetime_total_costs lifetime_gross_margin avg_charge_per_encounter avg_cost_per_encounter

    current_encounter_primary_payer current_encounter_secondary_payer current_encounter_tertiary_payer
    most_frequent_payer unique_payer_count

    current_encounter_disposition most_recent_disposition home_discharge_count snf_transfer_count
    hospital_transfer_count home_discharge_rate ever_expired birth_weight abortion_indicator

    created_timestamp updated_timestamp load_timestamp source_table etl_batch_id data_quality_score record_status
    is_current
    """.split())

# Published columns whose values depend on when the row was written.
AUDIT_COLUMNS = (
    "created_timestamp",
    "updated_timestamp",
    "load_timestamp",
    "etl_batch_id",
)

GOLD_COLUMNS = (
    *PUBLISHED_COLUMNS,
    "modal_payer",
    *REPORTED_FLAGS.values(),
    "record_id",
    "bronze_load_timestamp",
    AGE_PARTITION,
    FACILITY_BUCKET,
)
