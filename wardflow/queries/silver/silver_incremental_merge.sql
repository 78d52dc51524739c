WITH earlier AS (SELECT merge_key AS old_key, record_id AS old_id FROM silver WHERE snapshot = 'before')
SELECT record_id, CASE WHEN NOT is_new THEN 'kept' WHEN old_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    if(is_new, old_id, NULL) AS replaced_record_id, facility_id, discharge_year, age_group, gender, length_of_stay,
    patient_disposition, payment_typology_1, total_charges, total_costs, facility_facility_name, bronze_load_timestamp
FROM silver
LEFT JOIN earlier ON merge_key IS NOT DISTINCT FROM old_key
LEFT JOIN directory ON facility_id = listed_id
WHERE snapshot = 'after'
