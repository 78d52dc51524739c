SELECT age_group AS patient_age_group, count(DISTINCT cohort) AS cohorts, count(*) AS encounters,
    coalesce(sum(charges), 0)::DOUBLE AS lifetime_charges, coalesce(sum(costs), 0)::DOUBLE AS lifetime_costs,
    count(*) FILTER (type_of_admission = 'Emergency') AS emergency_encounters,
    lifetime_charges / cohorts AS avg_cohort_charges,
    100 * count(DISTINCT cohort) FILTER (cohort_deaths > 0) / cohorts AS expired_cohort_pct,
    if(lifetime_charges = 0, 0, sum(cohort_rows * total_charges) / lifetime_charges) AS overstatement
FROM gold
GROUP BY age_group
