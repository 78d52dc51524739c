SELECT * EXCLUDE (update_id)
FROM control_updates
QUALIFY row_number() OVER (PARTITION BY table_name, watermark_column ORDER BY last_updated DESC, update_id DESC) = 1
