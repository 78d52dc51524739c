WITH years AS (
    SELECT year FROM cleansed WHERE year BETWEEN 1900 AND 2026 UNION SELECT year(bronze_load_timestamp) FROM discharges
),
calendar AS (
    SELECT unnest(generate_series(make_date(min(year), 1, 1), make_date(max(year), 12, 31), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM years
)
SELECT calendar_date, year(calendar_date)::INTEGER AS calendar_year,
    quarter(calendar_date)::INTEGER AS calendar_quarter, month(calendar_date)::INTEGER AS calendar_month,
    isodow(calendar_date)::INTEGER AS iso_weekday, count(record_id) AS rows_loaded
FROM calendar LEFT JOIN discharges ON calendar_date = bronze_load_timestamp::DATE
GROUP BY ALL
