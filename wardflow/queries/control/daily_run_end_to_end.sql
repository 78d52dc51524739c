SELECT age_group AS patient_age_group, gender AS patient_gender, count(*) AS patient_count,
    count(*) FILTER (isinf(bronze_load_timestamp)) AS landed_count,
    coalesce(sum(charges), 0)::DOUBLE AS total_charges, avg(cohort_charges)::DOUBLE AS avg_charges
FROM gold
GROUP BY ALL
