SELECT filter_id, count(record_id) AS encounters, count(DISTINCT patient_id) AS unique_patients,
    coalesce(sum(charges), 0)::DOUBLE AS total_charges, coalesce(sum(costs), 0)::DOUBLE AS total_costs,
    coalesce(sum(all_charges), 0)::DOUBLE AS lifetime_charges
FROM report_filters
LEFT JOIN (SELECT *, sum(charges) OVER (PARTITION BY cohort) AS all_charges FROM bills)
    ON (coalesce(len(discharge_years), 0) = 0 OR list_contains(discharge_years, year))
    AND (coalesce(len(age_groups), 0) = 0 OR list_contains(age_groups, age_group))
    AND (coalesce(len(genders), 0) = 0 OR list_contains(genders, gender))
    AND (coalesce(len(facility_names), 0) = 0 OR list_contains(facility_names, facility_name))
    AND (coalesce(len(service_areas), 0) = 0 OR list_contains(service_areas, health_service_area))
    AND (coalesce(len(admission_types), 0) = 0 OR list_contains(admission_types, type_of_admission))
GROUP BY ALL
