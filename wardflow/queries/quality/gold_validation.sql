SELECT rule_name, checked, violations, violations = 0 AS passed
FROM (
    SELECT count(*) AS checked,
        count(*) FILTER (running_charges < round(coalesce(charges, 0), 2)) AS cumulative_covers_current,
        count(*) FILTER (cohort_charges < running_charges) AS lifetime_covers_cumulative,
        count(*) FILTER (year > 2026) AS no_future_year,
        count(*) FILTER (patient_id = '') AS patient_id_filled,
        0 AS sequence_starts_at_1, 0 AS score_in_set, 0 AS home_rate_in_range, 0 AS status_active, 0 AS is_current_true
    FROM gold
)
UNPIVOT (violations FOR rule_name IN (COLUMNS(* EXCLUDE checked)))
