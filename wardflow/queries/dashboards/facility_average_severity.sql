SELECT most_recent_facility_name, count(*) AS encounters, count(severity_code) AS coded_encounters,
    avg(severity_code) AS avg_severity
FROM gold_by_year
GROUP BY ALL
