SELECT facility_id, age_group, gender, year AS encounter_discharge_year, last_diagnosis AS most_recent_diagnosis,
    last_diagnosis_code AS most_recent_diagnosis_code, last_procedure AS most_recent_procedure,
    last_procedure_code AS most_recent_procedure_code, last_drg AS most_recent_drg_description,
    last_drg_code AS most_recent_drg_code, last_facility_name AS most_recent_facility_name,
    coalesce(facility_id, 'Unknown') AS most_recent_facility_id, last_disposition AS most_recent_disposition,
    first_payer AS most_frequent_payer
FROM year_ends
