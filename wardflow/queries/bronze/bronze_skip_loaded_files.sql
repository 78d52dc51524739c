SELECT file_name,
    CASE WHEN held > 0 THEN 'skipped' WHEN is_refused THEN 'refused' ELSE 'loaded' END AS action,
    coalesce(held, 0) AS rows_before, if(action = 'loaded', records, 0) AS rows_added,
    rows_before + rows_added AS rows_after
FROM file_facts
LEFT JOIN (SELECT source_file AS file_name, count(*) AS held FROM discharges GROUP BY ALL) USING (file_name)
WHERE dataset = 'discharges'
