SELECT facility_id, count(*) AS rows_before, count(*) FILTER (is_deleted) AS rows_deleted,
    count(*) FILTER (NOT is_deleted) AS rows_left,
    coalesce(sum(charges) FILTER (NOT is_deleted), 0)::DOUBLE AS charges_left,
    count(*) FILTER (is_deleted AND NOT in_scope) AS deleted_outside_scope
FROM (
    SELECT *, bool_or(is_new) OVER (PARTITION BY patient_id) AS is_deleted,
        bool_or(is_new) OVER (PARTITION BY cohort) AS in_scope
    FROM bills
)
GROUP BY facility_id
