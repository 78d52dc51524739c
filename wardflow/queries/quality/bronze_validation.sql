WITH per_file AS (SELECT count(DISTINCT bronze_batch_id) AS batches FROM discharges GROUP BY source_file),
per_batch AS (SELECT bronze_batch_id, count(DISTINCT bronze_load_timestamp) AS times FROM discharges GROUP BY ALL)
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'not_empty' AS rule_name, 1::BIGINT AS checked, (count(*) = 0)::BIGINT AS violations FROM discharges
    UNION ALL
    SELECT 'audit_filled', count(*),
        count(*) - count(bronze_load_timestamp) FILTER (source_file <> '' AND bronze_batch_id <> '')
    FROM discharges
    UNION ALL
    SELECT 'no_duplicate_rows', count(*),
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (record_id) FROM discharges))
    FROM discharges
    UNION ALL
    SELECT 'file_loaded_once', count(*), count(*) FILTER (batches > 1) FROM per_file
    UNION ALL
    SELECT 'one_time_per_batch', count(*), count(*) FILTER (times > 1) FROM per_batch
    UNION ALL
    SELECT 'batch_id_format', count(*), count(*) FILTER (bronze_batch_id NOT SIMILAR TO 'bronze_batch_\d{8}_\d{6}')
    FROM per_batch
)
