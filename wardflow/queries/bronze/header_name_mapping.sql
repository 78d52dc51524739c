SELECT dataset, raw_name,
    trim(regexp_replace(regexp_replace(raw_name, '[ ,;{}()\n\t=]', '_', 'g'), '_+', '_', 'g'), '_') AS lenient_name,
    name AS strict_name, count(DISTINCT file_name) AS file_count,
    count(DISTINCT file_name) FILTER (uses > 1) AS clash_files
FROM (SELECT *, count(*) OVER (PARTITION BY dataset, file_name, name) AS uses FROM headers)
GROUP BY ALL
