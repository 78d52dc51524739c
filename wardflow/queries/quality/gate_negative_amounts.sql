SELECT *, if(total_rows = 0, 0, 100 * negative_rows / total_rows) AS negative_pct, 0.5::DOUBLE AS threshold_pct,
    negative_pct <= 0.5 AS passed
FROM (
    SELECT 'total_charges' AS column_name, count(*) AS total_rows, count(*) FILTER (total_charges < 0) AS negative_rows
    FROM cleansed
    UNION ALL
    SELECT 'total_costs', count(*), count(*) FILTER (total_costs < 0) FROM cleansed
)
