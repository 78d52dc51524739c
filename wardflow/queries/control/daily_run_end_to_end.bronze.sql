SELECT *, 0 AS snapshot FROM discharges
UNION ALL BY NAME
SELECT row_number() OVER (ORDER BY arrived_at, file_name, line) AS record_id, 0 AS snapshot,
    TIMESTAMP 'infinity' AS bronze_load_timestamp, field['facility_id'] AS facility_id,
    field['operating_certificate_number'] AS operating_certificate_number, field['discharge_year'] AS discharge_year,
    field['age_group'] AS age_group, field['gender'] AS gender, field['race'] AS race, field['ethnicity'] AS ethnicity,
    field['zip_code_3_digits'] AS zip_code_3_digits, field['ccs_diagnosis_code'] AS ccs_diagnosis_code,
    field['ccs_procedure_code'] AS ccs_procedure_code, field['length_of_stay'] AS length_of_stay,
    field['total_charges'] AS total_charges, field['total_costs'] AS total_costs
FROM accepted_records
WHERE file_name NOT IN (SELECT source_file FROM discharges)
