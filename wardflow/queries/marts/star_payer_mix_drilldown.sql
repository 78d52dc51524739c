WITH labelled AS (
    SELECT facility_id, diagnosis_code, payer, charges, costs,
        last_value(if(facility_id IS NULL, NULL, facility_name) IGNORE NULLS) OVER (
            PARTITION BY facility_id ORDER BY bronze_load_timestamp, record_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        ) AS facility_name,
        last_value(if(diagnosis_code IS NULL, NULL, ccs_diagnosis_description) IGNORE NULLS) OVER (
            PARTITION BY diagnosis_code ORDER BY bronze_load_timestamp, record_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        ) AS diagnosis,
        count(*) OVER (PARTITION BY facility_id, diagnosis_code) AS all_payers
    FROM silver
)
SELECT facility_id, diagnosis_code, payer, facility_name, diagnosis, count(*) AS encounters,
    coalesce(sum(charges), 0)::DOUBLE AS total_charges, coalesce(sum(costs), 0)::DOUBLE AS total_costs,
    100 * count(*) / max(all_payers) AS share_pct
FROM labelled
GROUP BY ALL
