SELECT *, 'before' AS snapshot FROM discharges WHERE bronze_load_timestamp < TIMESTAMP '2026-03-25'
UNION ALL
SELECT *, 'after' FROM discharges
