SELECT record_id, facility_id, age_group, gender, year AS encounter_discharge_year,
    sequence_number::INTEGER AS encounter_sequence_number, running_stay AS cumulative_length_of_stay,
    running_charges::DOUBLE AS cumulative_charges, running_costs::DOUBLE AS cumulative_costs
FROM gold
