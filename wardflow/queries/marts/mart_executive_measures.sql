WITH per_facility AS (SELECT avg(length_of_stay) AS stay, avg(severity_code) AS mix FROM silver GROUP BY facility_id)
SELECT billed AS total_charges, spent AS total_costs, billed - spent AS net_margin,
    if(billed = 0, 0, (billed - spent) / billed) AS margin_ratio, total_cases, ed_visits,
    (SELECT avg(stay) FROM per_facility) AS average_los, (SELECT avg(mix) FROM per_facility) AS average_case_mix
FROM (
    SELECT coalesce(sum(charges), 0)::DOUBLE AS billed, coalesce(sum(costs), 0)::DOUBLE AS spent,
        count(*) FILTER (age_group IN ('0-17', '18-29', '70+')) AS total_cases,
        count(*) FILTER (emergency_department_indicator = 'Y') AS ed_visits
    FROM silver
)
