SELECT year AS encounter_discharge_year, count(*) AS encounters, count(DISTINCT patient_id) AS unique_patients,
    coalesce(sum(charges), 0)::DOUBLE AS total_charges, coalesce(sum(costs), 0)::DOUBLE AS total_costs,
    sum(cohort_transfers)::BIGINT AS hospital_transfer_sum,
    count(*) FILTER (patient_disposition LIKE '%Hospital%') AS own_hospital_transfers
FROM gold
GROUP BY ALL
