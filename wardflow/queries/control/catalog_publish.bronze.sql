SELECT *, 1 AS snapshot FROM discharges WHERE bronze_load_timestamp < TIMESTAMP '2026-03-25'
UNION ALL
SELECT *, 2 FROM discharges
