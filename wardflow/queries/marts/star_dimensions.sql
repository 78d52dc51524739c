SELECT dimension, member_key,
    first(text ORDER BY bronze_load_timestamp DESC, record_id DESC) FILTER (text IS NOT NULL) AS label,
    count(DISTINCT text) AS label_variants, count(*) AS encounters
FROM (
    SELECT bronze_load_timestamp, record_id, unnest(['diagnosis', 'facility', 'payer']) AS dimension,
        unnest([diagnosis_code::VARCHAR, facility_id, payer]) AS member_key,
        unnest([ccs_diagnosis_description, facility_name, payer]) AS text
    FROM silver
)
WHERE member_key IS NOT NULL
GROUP BY ALL
