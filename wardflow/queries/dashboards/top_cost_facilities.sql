SELECT (row_number() OVER (ORDER BY sum(cohort_costs) DESC, most_recent_facility_name))::INTEGER AS position,
    most_recent_facility_name, count(*) AS encounters, sum(cohort_costs)::DOUBLE AS lifetime_costs,
    coalesce(sum(costs), 0)::DOUBLE AS own_costs
FROM gold_by_year
GROUP BY most_recent_facility_name
QUALIFY position <= 5
