SELECT health_service_area AS service_area, count(*) AS encounters, sum(cohort_margin)::DOUBLE AS lifetime_gross_margin,
    round(sum(coalesce(charges, 0) - coalesce(costs, 0)), 2)::DOUBLE AS own_margin
FROM gold
GROUP BY ALL
