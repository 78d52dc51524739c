WITH all_columns AS (
    SELECT name, NULL::DATE AS added_on FROM discharge_columns
    UNION ALL
    SELECT name, min(arrived_at)::DATE
    FROM headers JOIN file_facts USING (dataset, file_name)
    WHERE dataset = 'discharges' AND NOT is_refused AND records > 0 AND NOT is_known AND name <> ''
    GROUP BY name
)
SELECT name AS column_name, added_on, count(value) AS filled_rows,
    (SELECT count(*) FROM accepted_records) - count(value) AS null_rows
FROM all_columns LEFT JOIN accepted_fields USING (name)
GROUP BY name, added_on
