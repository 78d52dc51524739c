SELECT record_id, facility_id, age_group, gender, year AS encounter_discharge_year, bronze_batch_id,
    max(year) OVER earlier_loads AS latest_known_year, latest_known_year - year AS years_late
FROM silver
WHERE year BETWEEN 1900 AND 2026
WINDOW earlier_loads AS (
    PARTITION BY cohort ORDER BY epoch_us(bronze_load_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY years_late > 0
