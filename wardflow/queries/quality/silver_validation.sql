SELECT rule_name, checked, violations,
    violations = 0 OR (ends_with(rule_name, '_filled') AND violations * 20 < checked) AS passed
FROM (
    SELECT count(*) AS checked,
        count(*) FILTER (total_charges < 0) AS charges_not_negative,
        count(*) FILTER (total_costs < 0) AS costs_not_negative,
        count(*) FILTER (length_of_stay < 0) AS stay_not_negative,
        count(*) FILTER (length_of_stay > 120) AS stay_at_most_120,
        count(*) FILTER (gender NOT IN ('Male', 'Female', 'U', 'Unknown')) AS gender_standard,
        count(*) - count(facility_id) AS facility_id_filled,
        count(*) - count(age_group) AS age_group_filled,
        count(*) - count(gender) AS gender_filled,
        count(*) - count(DISTINCT merge_key) AS merge_key_unique
    FROM silver
)
UNPIVOT (violations FOR rule_name IN (COLUMNS(* EXCLUDE checked)))
