SELECT file_name AS source_file, count(*) AS record_count, count(*) FILTER (is_rescued) AS rescued_count,
    count(DISTINCT field['facility_id']) AS facility_count,
    sum(try_cast(regexp_replace(field['total_charges'], '[^0-9.-]', '', 'g') AS DOUBLE)) AS total_charges
FROM accepted_records
GROUP BY ALL
