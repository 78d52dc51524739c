SELECT table_name, watermark_column, watermark_value, last_batch_id, last_batch_record_count, total_record_count,
    status, last_updated, max(last_updated) FILTER (status = 'SUCCESS') OVER writes AS last_success_at,
    count(DISTINCT if(status = 'FAILED', update_id, NULL)) OVER writes AS failed_writes
FROM control_updates
WINDOW writes AS (PARTITION BY table_name)
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY last_updated DESC, update_id DESC) = 1
