WITH cells AS (
    SELECT column_name, value, count(value) OVER (PARTITION BY column_name, value) AS uses
    FROM (SELECT * EXCLUDE (record_id, bronze_load_timestamp, source_file, bronze_batch_id) FROM discharges)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) - count(value) AS null_rows, count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS padded_rows,
    count(try_cast(value AS INTEGER)) FILTER (regexp_full_match(value, ' *[+-]?[0-9]+ *')) AS whole_number_rows,
    count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY uses DESC, value) AS top_value, max(uses) AS top_rows
FROM cells
GROUP BY ALL
