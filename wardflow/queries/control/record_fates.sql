SELECT DISTINCT keyed.record_id, keyed.source_file, keyed.bronze_batch_id,
    CASE WHEN silver.record_id <> keyed.record_id THEN 'replaced'
        WHEN bills.record_id <> keyed.record_id THEN 'doubled_bill' ELSE 'published' END AS fate,
    silver.record_id AS silver_record_id, if(silver.is_new, 2, 1) AS silver_run, bills.record_id AS gold_record_id,
    if(bool_or(keyed.is_new) OVER (PARTITION BY keyed.cohort), 2, 1) AS gold_run
FROM keyed
JOIN silver ON silver.merge_key IS NOT DISTINCT FROM keyed.merge_key
JOIN bills ON bills.bill_key IS NOT DISTINCT FROM silver.bill_key
