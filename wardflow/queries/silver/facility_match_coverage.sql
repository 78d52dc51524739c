SELECT bronze_batch_id, count(*) AS total_rows, count(*) - count(facility_id) AS null_id_rows,
    count(facility_id) - count(listed_id) AS unmatched_rows,
    count(listed_id) - count(facility_facility_name) AS unnamed_rows, count(facility_facility_name) AS enriched_rows,
    100 * enriched_rows / total_rows AS coverage_pct,
    count(DISTINCT facility_id) FILTER (listed_id IS NULL) AS unmatched_ids
FROM discharges LEFT JOIN directory ON facility_id = listed_id
GROUP BY bronze_batch_id
