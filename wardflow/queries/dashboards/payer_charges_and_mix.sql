SELECT payer, coalesce(own_rows, 0) AS encounters, coalesce(charges, 0)::DOUBLE AS total_charges,
    coalesce(mix_rows, 0) AS mix_encounters, 100 * coalesce(mix_rows, 0) / sum(mix_rows) OVER () AS mix_share_pct
FROM (SELECT payer, count(*) AS own_rows, sum(charges) AS charges FROM bills GROUP BY payer)
FULL JOIN (SELECT mix_payer AS payer, count(*) AS mix_rows FROM gold_by_year GROUP BY mix_payer) USING (payer)
