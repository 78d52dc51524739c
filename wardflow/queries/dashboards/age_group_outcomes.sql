SELECT age_group AS patient_age_group, count(*) AS encounters, avg(home_rate)::DOUBLE AS home_discharge_rate,
    avg(mean_cost)::DOUBLE AS avg_cost_per_encounter
FROM gold
GROUP BY ALL
