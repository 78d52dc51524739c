SELECT *, 100 * batch_record_count / total_record_count AS share_pct, share_pct > 20 AS oversized
FROM (
    SELECT bronze_batch_id, count(*) AS batch_record_count, count(DISTINCT source_file) AS file_count,
        max(bronze_load_timestamp) AS watermark_value,
        (sum(count(*)) OVER (ORDER BY max(bronze_load_timestamp), bronze_batch_id))::BIGINT AS total_record_count
    FROM discharges
    GROUP BY bronze_batch_id
)
