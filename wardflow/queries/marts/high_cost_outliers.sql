WITH ranked AS (
    SELECT record_id, facility_id, drg_code, total_costs, count(*) OVER (PARTITION BY drg_code) AS group_rows,
        count(*) OVER (PARTITION BY drg_code ORDER BY total_costs) AS at_or_below
    FROM silver
    WHERE total_costs > 0 AND drg_code IS NOT NULL
)
SELECT record_id, facility_id, drg_code, total_costs,
    min(total_costs) FILTER (100 * at_or_below >= 99 * group_rows) OVER (PARTITION BY drg_code) AS cost_limit,
    group_rows, round(total_costs::DECIMAL(28, 6) - cost_limit::DECIMAL(28, 6), 2)::DOUBLE AS excess_costs
FROM ranked
QUALIFY total_costs > cost_limit
