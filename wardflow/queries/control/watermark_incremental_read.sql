SELECT *, max(bronze_load_timestamp) OVER () AS new_watermark
FROM (
    SELECT record_id, facility_id, discharge_year, bronze_batch_id, bronze_load_timestamp, (
        SELECT watermark_value FROM control_updates
        WHERE table_name = 'silver_discharges' AND watermark_column = 'bronze_load_timestamp' AND status = 'SUCCESS'
        ORDER BY last_updated DESC, update_id DESC
        LIMIT 1
    ) AS old_watermark
    FROM discharges
)
WHERE old_watermark IS NULL OR bronze_load_timestamp > old_watermark
