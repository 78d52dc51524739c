-- One snapshot per day of arrival, with the records up to that day and their values under further names.
SELECT snapshot, arrived_at AS bronze_load_timestamp, row_number() OVER (ORDER BY file_name, line) AS record_id,
    list_sort([
        entry FOR entry IN map_entries(field)
        IF entry.value IS NOT NULL AND entry.key <> '' AND NOT list_contains(known, entry.key)
    ]) AS extras,
    field['facility_id'] AS facility_id, field['facility_name'] AS facility_name,
    field['health_service_area'] AS health_service_area, field['hospital_county'] AS hospital_county,
    field['operating_certificate_number'] AS operating_certificate_number,
    field['permanent_facility_id'] AS permanent_facility_id, field['age_group'] AS age_group,
    field['zip_code_3_digits'] AS zip_code_3_digits, field['gender'] AS gender, field['race'] AS race,
    field['ethnicity'] AS ethnicity, field['length_of_stay'] AS length_of_stay,
    field['type_of_admission'] AS type_of_admission, field['patient_disposition'] AS patient_disposition,
    field['discharge_year'] AS discharge_year, field['ccs_diagnosis_code'] AS ccs_diagnosis_code,
    field['ccs_diagnosis_description'] AS ccs_diagnosis_description,
    field['ccs_procedure_code'] AS ccs_procedure_code,
    field['ccs_procedure_description'] AS ccs_procedure_description, field['apr_drg_code'] AS apr_drg_code,
    field['apr_drg_description'] AS apr_drg_description, field['apr_mdc_code'] AS apr_mdc_code,
    field['apr_mdc_description'] AS apr_mdc_description,
    field['apr_severity_of_illness_code'] AS apr_severity_of_illness_code,
    field['apr_severity_of_illness_description'] AS apr_severity_of_illness_description,
    field['apr_risk_of_mortality'] AS apr_risk_of_mortality,
    field['apr_medical_surgical_description'] AS apr_medical_surgical_description,
    field['payment_typology_1'] AS payment_typology_1, field['payment_typology_2'] AS payment_typology_2,
    field['payment_typology_3'] AS payment_typology_3,
    field['emergency_department_indicator'] AS emergency_department_indicator,
    field['total_charges'] AS total_charges, field['total_costs'] AS total_costs,
    field['birth_weight'] AS birth_weight, field['abortion_edit_indicator'] AS abortion_edit_indicator
FROM accepted_records
JOIN (SELECT DISTINCT arrived_at::DATE AS snapshot FROM accepted_records) ON arrived_at::DATE <= snapshot,
    (SELECT list(name) AS known FROM discharge_columns)
