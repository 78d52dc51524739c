SELECT patient_id AS patient_surrogate_id, count(*) AS encounters, count(DISTINCT facility_id) AS facilities_visited,
    count(DISTINCT diagnosis_code) AS unique_diagnoses, min(year) AS first_year, max(year) AS last_year,
    coalesce(round(sum(charges), 2), 0)::DOUBLE AS lifetime_charges,
    coalesce(round(sum(costs), 2), 0)::DOUBLE AS lifetime_costs,
    coalesce(
        any_value(facility_id ORDER BY year DESC NULLS LAST, record_id DESC), 'Unknown'
    ) AS most_recent_facility_id,
    coalesce(
        any_value(ccs_diagnosis_description ORDER BY year DESC NULLS LAST, record_id DESC), 'Not Specified'
    ) AS most_recent_diagnosis,
    count(*) FILTER (apr_risk_of_mortality = 'Extreme') > 0 AS extreme_risk,
    if(bool_or(patient_disposition = 'Expired'), 'Yes', 'No') AS ever_expired
FROM bills
GROUP BY patient_id
