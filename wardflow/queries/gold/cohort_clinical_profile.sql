SELECT facility_id, age_group, gender,
    ['Minor', 'Moderate', 'Major', 'Extreme'][
        first(severity_rank ORDER BY severity_code DESC NULLS LAST, severity_rank DESC)
    ] AS highest_severity_ever,
    coalesce(
        first(apr_risk_of_mortality ORDER BY risk_rank DESC, apr_risk_of_mortality NULLS LAST), 'Unknown'
    ) AS highest_mortality_risk_ever,
    max(cohort_emergencies) AS emergency_encounter_count, max(cohort_ed_visits) AS ed_visit_count,
    count(DISTINCT diagnosis_code) AS unique_diagnoses_count, count(DISTINCT facility_id) AS unique_facilities_visited
FROM (
    SELECT *, ['Minor', 'Moderate', 'Major', 'Extreme'] AS labels,
        coalesce(list_position(labels, apr_severity_of_illness_description), 1) AS severity_rank,
        coalesce(list_position(labels, apr_risk_of_mortality), 0) AS risk_rank
    FROM gold
)
GROUP BY facility_id, age_group, gender
