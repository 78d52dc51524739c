SELECT count(*) AS total_records, count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT facility_id) AS unique_facilities,
    if(count(*) = 0, 0, 100 * count(facility_facility_name) / count(*)) AS enriched_pct,
    avg(cohort_charges)::DOUBLE AS avg_lifetime_charges, avg(cohort_costs)::DOUBLE AS avg_lifetime_costs,
    avg(cohort_rows) AS avg_encounters, avg(home_rate)::DOUBLE AS avg_home_discharge_rate,
    avg(score) AS avg_quality_score
FROM gold LEFT JOIN directory ON facility_id = listed_id
