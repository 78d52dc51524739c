WITH stays AS (
    SELECT facility_id, length_of_stay, severity_code,
        avg(length_of_stay) OVER (PARTITION BY drg_code, severity_code) AS expected
    FROM silver
    WHERE length_of_stay >= 0 AND drg_code IS NOT NULL AND severity_code IS NOT NULL
)
SELECT facility_id, facility_facility_name AS facility_name, facility_total_beds AS total_beds, count(*) AS cases,
    sum(length_of_stay)::BIGINT AS observed_days, sum(expected) AS expected_days,
    sum(length_of_stay) / nullif(sum(expected), 0) AS stay_ratio, avg(severity_code) AS case_mix_index
FROM stays LEFT JOIN directory ON facility_id = listed_id
WHERE facility_id IS NOT NULL
GROUP BY ALL
