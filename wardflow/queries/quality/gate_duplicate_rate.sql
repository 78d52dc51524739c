SELECT count(*) AS total_rows, count(DISTINCT content) AS distinct_rows, total_rows - distinct_rows AS duplicate_rows,
    if(total_rows = 0, 0, 100 * duplicate_rows / total_rows) AS duplicate_pct, 10::DOUBLE AS threshold_pct,
    duplicate_pct <= 10 AS passed
FROM keyed
