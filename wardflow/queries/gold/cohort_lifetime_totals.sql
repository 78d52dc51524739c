SELECT facility_id, age_group, gender, cohort_rows AS total_lifetime_encounters,
    cohort_charges::DOUBLE AS lifetime_total_charges, cohort_costs::DOUBLE AS lifetime_total_costs,
    cohort_margin::DOUBLE AS lifetime_gross_margin, mean_charge::DOUBLE AS avg_charge_per_encounter,
    mean_cost::DOUBLE AS avg_cost_per_encounter, mean_stay::DOUBLE AS avg_patient_length_of_stay
FROM cohort_ends
