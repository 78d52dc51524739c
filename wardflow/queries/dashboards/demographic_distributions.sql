SELECT dimension, label, count(*) AS encounters, count(DISTINCT patient_id) AS unique_patients,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share_pct,
    (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, label NULLS LAST))::INTEGER AS position
FROM (
    SELECT patient_id, age_group, gender, coalesce(race, 'Unknown') AS race,
        coalesce(ethnicity, 'Unknown') AS ethnicity, zip_code_3_digits
    FROM bills
)
UNPIVOT INCLUDE NULLS (label FOR dimension IN (COLUMNS(* EXCLUDE patient_id)))
GROUP BY dimension, label
