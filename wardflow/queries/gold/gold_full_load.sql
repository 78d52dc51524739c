WITH profiles AS (
    SELECT cohort,
        ['Minor', 'Moderate', 'Major', 'Extreme'][
            first(severity_rank ORDER BY severity_code DESC NULLS LAST, severity_rank DESC)
        ] AS worst_severity,
        first(apr_risk_of_mortality ORDER BY risk_rank DESC, apr_risk_of_mortality NULLS LAST) AS worst_risk,
        count(DISTINCT diagnosis_code) AS diagnoses, count(DISTINCT facility_id) AS sites,
        count(DISTINCT payment_typology_1) AS payers
    FROM (
        SELECT *, ['Minor', 'Moderate', 'Major', 'Extreme'] AS labels,
            coalesce(list_position(labels, apr_severity_of_illness_description), 1) AS severity_rank,
            coalesce(list_position(labels, apr_risk_of_mortality), 0) AS risk_rank
        FROM bills
    )
    GROUP BY cohort
)
SELECT g.record_id, g.patient_id AS patient_surrogate_id, g.age_group AS patient_age_group, g.gender AS patient_gender,
    coalesce(g.race, 'Unknown') AS patient_race, coalesce(g.ethnicity, 'Unknown') AS patient_ethnicity,
    g.zip_code_3_digits AS patient_zip_code_3_digits,

    g.sequence_number AS encounter_sequence_number, g.cohort_rows AS total_lifetime_encounters,
    g.year AS encounter_discharge_year, g.type_of_admission AS encounter_admission_type,
    coalesce(g.length_of_stay, 0) AS encounter_length_of_stay, g.running_stay AS cumulative_length_of_stay,
    g.mean_stay::DOUBLE AS avg_patient_length_of_stay, g.emergency_department_indicator AS encounter_ed_indicator,
    g.cohort_emergencies AS emergency_encounter_count, g.cohort_ed_visits AS ed_visit_count,

    g.facility_id AS current_encounter_facility_id, g.facility_name AS current_encounter_facility_name,
    g.hospital_county AS current_encounter_hospital_county, g.health_service_area AS current_encounter_service_area,
    g.certificate AS current_encounter_cert_number, facility_facility_name AS facility_name_enriched,
    facility_facility_type AS facility_type, facility_hospital_county AS facility_county,
    facility_health_service_area AS facility_service_area, facility_hospital_ownership AS facility_ownership,
    facility_total_beds, facility_description, facility_address, facility_city, facility_state, facility_zip_code,
    facility_phone, coalesce(g.facility_id, 'Unknown') AS most_recent_facility_id,
    y.last_facility_name AS most_recent_facility_name, sites AS unique_facilities_visited,

    g.diagnosis_code AS current_encounter_diagnosis_code,
    g.ccs_diagnosis_description AS current_encounter_diagnosis_desc,
    y.last_diagnosis_code AS most_recent_diagnosis_code, y.last_diagnosis AS most_recent_diagnosis,
    diagnoses AS unique_diagnoses_count, g.drg_code AS current_encounter_drg_code,
    g.apr_drg_description AS current_encounter_drg_desc, y.last_drg_code AS most_recent_drg_code,
    y.last_drg AS most_recent_drg_description, g.mdc_code AS current_encounter_mdc_code,
    g.apr_mdc_description AS current_encounter_mdc_desc, g.procedure_code AS current_encounter_procedure_code,
    g.ccs_procedure_description AS current_encounter_procedure_desc,
    y.last_procedure_code AS most_recent_procedure_code, y.last_procedure AS most_recent_procedure,

    g.severity_code AS current_encounter_severity_code,
    g.apr_severity_of_illness_description AS current_encounter_severity_desc, worst_severity AS highest_severity_ever,
    g.apr_risk_of_mortality AS current_encounter_mortality_risk,
    coalesce(worst_risk, 'Unknown') AS highest_mortality_risk_ever,
    g.apr_medical_surgical_description AS current_encounter_med_surg_type,

    coalesce(g.total_charges, 0) AS current_encounter_charges, coalesce(g.total_costs, 0) AS current_encounter_costs,
    g.running_charges::DOUBLE AS cumulative_charges, g.running_costs::DOUBLE AS cumulative_costs,
    g.cohort_charges::DOUBLE AS lifetime_total_charges, g.cohort_costs::DOUBLE AS lifetime_total_costs,
    g.cohort_margin::DOUBLE AS lifetime_gross_margin, g.mean_charge::DOUBLE AS avg_charge_per_encounter,
    g.mean_cost::DOUBLE AS avg_cost_per_encounter,

    g.payer AS current_encounter_primary_payer, g.payment_typology_2 AS current_encounter_secondary_payer,
    g.payment_typology_3 AS current_encounter_tertiary_payer, y.first_payer AS most_frequent_payer,
    payers AS unique_payer_count,

    g.patient_disposition AS current_encounter_disposition, y.last_disposition AS most_recent_disposition,
    g.cohort_home AS home_discharge_count, g.cohort_nursing AS snf_transfer_count,
    g.cohort_transfers AS hospital_transfer_count, g.home_rate::DOUBLE AS home_discharge_rate,
    if(g.cohort_deaths > 0, 'Yes', 'No') AS ever_expired, g.grams AS birth_weight,
    g.abortion_edit_indicator AS abortion_indicator,

    'silver_discharges' AS source_table, g.score AS data_quality_score, 'ACTIVE' AS record_status, true AS is_current
FROM gold AS g
JOIN year_ends AS y ON g.cohort IS NOT DISTINCT FROM y.cohort AND g.year IS NOT DISTINCT FROM y.year
JOIN profiles ON g.cohort IS NOT DISTINCT FROM profiles.cohort
LEFT JOIN directory ON g.facility_id = listed_id
