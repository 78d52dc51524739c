SELECT facility_id, count(*) AS total_rows, count(DISTINCT content) AS distinct_rows,
    count(DISTINCT merge_key) AS long_keys, count(DISTINCT short_key) AS short_keys,
    max(sharing) AS largest_short_group,
    count(*) - count(
        facility_id || operating_certificate_number || discharge_year || age_group || gender || race || ethnicity
        || zip_code_3_digits || ccs_diagnosis_code || ccs_procedure_code || length_of_stay
    ) AS null_long_key_rows,
    count(*) - count(
        facility_id || discharge_year || age_group || gender || ccs_diagnosis_code || apr_drg_code
    ) AS null_short_key_rows
FROM (SELECT *, count(DISTINCT content) OVER (PARTITION BY short_key) AS sharing FROM keyed)
GROUP BY facility_id
