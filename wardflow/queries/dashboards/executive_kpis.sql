SELECT count(*) AS total_encounters, sum(cohort_charges)::DOUBLE AS lifetime_charges,
    sum(cohort_costs)::DOUBLE AS lifetime_costs, sum(cohort_margin)::DOUBLE AS gross_margin,
    round(avg(mean_stay)::DECIMAL(30, 8), 2)::DOUBLE AS avg_length_of_stay,
    round(avg(mean_charge)::DECIMAL(30, 8), 2)::DOUBLE AS avg_charge_per_encounter,
    round(avg(mean_cost)::DECIMAL(30, 8), 2)::DOUBLE AS avg_cost_per_encounter,
    round(avg(home_rate)::DECIMAL(30, 8), 2)::DOUBLE AS home_discharge_rate
FROM gold
