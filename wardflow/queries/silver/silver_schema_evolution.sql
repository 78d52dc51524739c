SELECT snapshot AS batch_date, coalesce(names, []) AS extra_columns, total_rows, duplicate_rows,
    duplicate_rows * 10 <= total_rows AS duplicate_gate_passed, silver_rows, silver_extra_values
FROM (
    SELECT snapshot, count(*) AS total_rows, count(*) - count(DISTINCT (content, extras)) AS duplicate_rows
    FROM keyed WHERE bronze_load_timestamp::DATE = snapshot GROUP BY ALL
)
JOIN (
    SELECT snapshot, count(*) AS silver_rows, sum(len(extras))::BIGINT AS silver_extra_values FROM silver GROUP BY ALL
) USING (snapshot)
LEFT JOIN (
    SELECT arrived_at::DATE AS snapshot, list(DISTINCT name ORDER BY name) AS names
    FROM accepted_fields WHERE NOT is_known AND name <> '' GROUP BY ALL
) USING (snapshot)
