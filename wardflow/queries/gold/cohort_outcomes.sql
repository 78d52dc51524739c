SELECT facility_id, age_group, gender, cohort_rows AS total_lifetime_encounters, cohort_home AS home_discharge_count,
    cohort_nursing AS snf_transfer_count, cohort_transfers AS hospital_transfer_count,
    home_rate::DOUBLE AS home_discharge_rate, if(cohort_deaths > 0, 'Yes', 'No') AS ever_expired
FROM cohort_ends
