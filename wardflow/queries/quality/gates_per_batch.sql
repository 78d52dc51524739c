WITH loads AS (
    SELECT bronze_batch_id, count(*) AS total_rows, count(DISTINCT content) AS distinct_rows,
        [
            count(facility_id), count(facility_name), count(discharge_year), count(age_group), count(gender),
            count(patient_disposition)
        ] AS filled,
        greatest(count(*) FILTER (total_charges < 0), count(*) FILTER (total_costs < 0)) AS negatives
    FROM keyed
    GROUP BY bronze_batch_id
)
SELECT bronze_batch_id, total_rows, 100 * (total_rows - list_min(filled)) / total_rows AS max_null_pct,
    ['facility_id', 'facility_name', 'discharge_year', 'age_group', 'gender', 'patient_disposition'][
        list_position(filled, nullif(list_min(filled), total_rows))
    ] AS worst_null_column,
    100 * (total_rows - distinct_rows) / total_rows AS duplicate_pct, 100 * negatives / total_rows AS max_negative_pct,
    (max_null_pct <= 5)::INTEGER + (duplicate_pct <= 10)::INTEGER + (max_negative_pct <= 0.5)::INTEGER AS gates_passed,
    if(gates_passed = 3, 'PASSED', 'FAILED') AS verdict
FROM loads
