"""Column names, keys and coded values of the discharge and facility feeds."""

# Columns of a discharge file, after header cleaning.
DISCHARGE_COLUMNS = (
    "facility_id",
    "facility_name",
    "health_service_area",
    "hospital_county",
    "operating_certificate_number",
    "permanent_facility_id",
    "age_group",
    "zip_code_3_digits",
    "gender",
    "race",
    "ethnicity",
    "length_of_stay",
    "type_of_admission",
    "patient_disposition",
    "discharge_year",
    "ccs_diagnosis_code",
    "ccs_diagnosis_description",
    "ccs_procedure_code",
    "ccs_procedure_description",
    "apr_drg_code",
    "apr_drg_description",
    "apr_mdc_code",
    "apr_mdc_description",
    "apr_severity_of_illness_code",
    "apr_severity_of_illness_description",
    "apr_risk_of_mortality",
    "apr_medical_surgical_description",
    "payment_typology_1",
    "payment_typology_2",
    "payment_typology_3",
    "emergency_department_indicator",
    "total_charges",
    "total_costs",
    "birth_weight",
    "abortion_edit_indicator",
)

# Columns of the facility directory, after header cleaning.
FACILITY_COLUMNS = (
    "facility_id",
    "facility_name",
    "facility_type",
    "hospital_county",
    "health_service_area",
    "hospital_ownership",
    "total_beds",
    "description",
    "address",
    "city",
    "state",
    "zip_code",
    "phone",
)

RECORD_ID = "record_id"
LOADED_AT = "bronze_load_timestamp"
SILVER_LOADED_AT = "silver_load_timestamp"
RESCUED_DATA = "rescued_data"
BRONZE_AUDIT_COLUMNS = (LOADED_AT, "source_file", "bronze_batch_id")
SILVER_AUDIT_COLUMNS = (SILVER_LOADED_AT, "silver_batch_id", "source_system")

# A facility corrects only a few earlier loads at a time, so an upsert leaves most partitions untouched.
FACILITY_BUCKET = "facility_bucket"
SILVER_PARTITION_COLUMNS = ("load_day", FACILITY_BUCKET)

_BRONZE_AUDIT_SCHEMA = (
    f"{LOADED_AT} timestamp_ntz, source_file string, bronze_batch_id string"
)
BRONZE_SCHEMA = f"{RECORD_ID} bigint, {' string, '.join(DISCHARGE_COLUMNS)} string, {_BRONZE_AUDIT_SCHEMA}"
DIRECTORY_SCHEMA = f"{RECORD_ID} bigint, {' string, '.join(FACILITY_COLUMNS)} string, {_BRONZE_AUDIT_SCHEMA}"

# Metadata columns added by the loader rather than sent by the hospital.
LOADER_COLUMNS = (RECORD_ID, RESCUED_DATA, *BRONZE_AUDIT_COLUMNS)

# Sort key for the versions of a row; the greatest value is the latest version.
RECENCY_COLUMNS = (LOADED_AT, RECORD_ID)

AMOUNT_COLUMNS = ("total_charges", "total_costs")

# Groups of related discharge columns, each with a low combined cardinality.
CATEGORICAL_COLUMN_GROUPS = (
    DISCHARGE_COLUMNS[:6],
    ("age_group", "gender", "race", "ethnicity", "discharge_year"),
    ("ccs_diagnosis_code", "ccs_diagnosis_description"),
    ("ccs_procedure_code", "ccs_procedure_description"),
    (
        "apr_drg_code",
        "apr_drg_description",
        "apr_mdc_code",
        "apr_mdc_description",
        "apr_medical_surgical_description",
    ),
    (
        "apr_severity_of_illness_code",
        "apr_severity_of_illness_description",
        "apr_risk_of_mortality",
        "type_of_admission",
        "patient_disposition",
        "emergency_department_indicator",
        "abortion_edit_indicator",
    ),
    ("payment_typology_1", "payment_typology_2", "payment_typology_3"),
    ("zip_code_3_digits", "length_of_stay"),
    BRONZE_AUDIT_COLUMNS,
)

# Columns subject to the null-rate quality check.
CRITICAL_COLUMNS = (
    "facility_id",
    "facility_name",
    "discharge_year",
    "age_group",
    "gender",
    "patient_disposition",
)

# The feed has no encounter id, so this composite key identifies an encounter in the cleansed data.
MERGE_KEY = (
    "facility_id",
    "operating_certificate_number",
    "discharge_year",
    "age_group",
    "gender",
    "race",
    "ethnicity",
    "zip_code_3_digits",
    "ccs_diagnosis_code",
    "ccs_procedure_code",
    "length_of_stay",
)

# A coarser encounter key. It collapses unrelated stays, so it is not the default.
SHORT_MERGE_KEY = (
    "facility_id",
    "discharge_year",
    "age_group",
    "gender",
    "ccs_diagnosis_code",
    "apr_drg_code",
)

# The feed has no patient id either, so history is tracked per cohort and per demographic group.
COHORT_KEY = ("facility_id", "age_group", "gender")
DEMOGRAPHIC_COLUMNS = ("age_group", "gender", "race", "ethnicity", "zip_code_3_digits")

UNKNOWN = "Unknown"

# Labels for severity of illness and risk of mortality, in ascending order of severity.
SEVERITY_LABELS = ("Minor", "Moderate", "Major", "Extreme")

# Earlier discharge years are treated as data entry errors.
EARLIEST_YEAR = 1900
