SELECT update_id, table_name, watermark_column, last_updated, watermark_value,
    lag(watermark_value) OVER runs AS previous_watermark, total_record_count,
    lag(total_record_count) OVER runs AS previous_total,
    coalesce(watermark_value < previous_watermark, false) AS watermark_went_back,
    coalesce(layer = 'silver' AND total_record_count < previous_total, false) AS count_fell
FROM (SELECT DISTINCT * FROM control_updates WHERE status = 'SUCCESS')
WINDOW runs AS (PARTITION BY table_name, watermark_column ORDER BY last_updated, update_id)
QUALIFY watermark_went_back OR count_fell
