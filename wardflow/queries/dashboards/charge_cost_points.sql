SELECT record_id, age_group AS patient_age_group, apr_severity_of_illness_description AS severity,
    coalesce(total_charges, 0) AS charges, coalesce(total_costs, 0) AS costs
FROM bills
WHERE apr_severity_of_illness_description IN ('Major', 'Extreme') AND age_group IN ('50-69', '70+')
