SELECT record_id, patient_id AS patient_surrogate_id, age_group AS patient_age_group, gender AS patient_gender,
    coalesce(race, 'Unknown') AS patient_race, coalesce(ethnicity, 'Unknown') AS patient_ethnicity,
    zip_code_3_digits AS patient_zip_code_3_digits, year AS encounter_discharge_year,
    coalesce(length_of_stay, 0) AS encounter_length_of_stay, facility_id AS current_encounter_facility_id,
    certificate AS current_encounter_cert_number, diagnosis_code AS current_encounter_diagnosis_code,
    procedure_code AS current_encounter_procedure_code, drg_code AS current_encounter_drg_code,
    mdc_code AS current_encounter_mdc_code, severity_code AS current_encounter_severity_code,
    coalesce(total_charges, 0) AS current_encounter_charges, coalesce(total_costs, 0) AS current_encounter_costs,
    payer AS current_encounter_primary_payer, grams AS birth_weight, score AS data_quality_score
FROM bills
