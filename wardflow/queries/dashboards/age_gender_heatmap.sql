SELECT age_group AS patient_age_group, gender AS patient_gender, count(*) AS encounters,
    count(DISTINCT cohort) AS cohorts, avg(cohort_rows) AS avg_lifetime_encounters
FROM gold
GROUP BY ALL
