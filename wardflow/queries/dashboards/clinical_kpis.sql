SELECT if(grouping(year) = 1, 'all', 'year') AS scope, year AS encounter_discharge_year, count(*) AS encounters,
    sum(cohort_emergencies)::BIGINT AS emergency_encounters, sum(cohort_ed_visits)::BIGINT AS ed_visits,
    round((100 * count(*) FILTER (cohort_deaths > 0) / count(*))::DECIMAL(30, 10), 2)::DOUBLE AS ever_expired_pct
FROM gold
GROUP BY ROLLUP (year)
HAVING count(*) > 0
