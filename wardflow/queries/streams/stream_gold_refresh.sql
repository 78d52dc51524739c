SELECT facility_id, age_group, gender, count(*) AS total_lifetime_encounters,
    max(cohort_charges)::DOUBLE AS lifetime_total_charges, max(cohort_costs)::DOUBLE AS lifetime_total_costs,
    count(DISTINCT diagnosis_code) AS unique_diagnoses_count, max(cohort_home) AS home_discharge_count,
    arg_max(last_disposition, sequence_number) AS most_recent_disposition
FROM gold
GROUP BY ALL
