SELECT record_id, facility_id, total_charges, bronze_batch_id, count(*) OVER copies AS copies,
    min(bronze_load_timestamp) OVER copies AS first_loaded
FROM keyed
WINDOW copies AS (PARTITION BY content)
QUALIFY row_number() OVER (PARTITION BY content ORDER BY bronze_load_timestamp DESC, record_id DESC) = 1
