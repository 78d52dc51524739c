SELECT facility_id, age_group, gender, arg_max(first_payer, sequence_number) AS first_payer,
    first(payer ORDER BY uses DESC, payer) AS modal_payer, max(uses) AS modal_payer_rows,
    count(DISTINCT payment_typology_1) AS unique_payer_count
FROM (SELECT *, count(payment_typology_1) OVER (PARTITION BY cohort, payment_typology_1) AS uses FROM gold)
GROUP BY facility_id, age_group, gender
