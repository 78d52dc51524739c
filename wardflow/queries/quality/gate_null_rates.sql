SELECT *, if(total_rows = 0, 0, 100 * null_rows / total_rows) AS null_pct, 5::DOUBLE AS threshold_pct,
    null_pct <= 5 AS passed
FROM (
    SELECT column_name, total_rows, total_rows - filled AS null_rows
    FROM (
        SELECT count(*) AS total_rows,
            count(COLUMNS('^(facility_id|facility_name|discharge_year|age_group|gender|patient_disposition)$'))
        FROM discharges
    )
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE total_rows)))
)
