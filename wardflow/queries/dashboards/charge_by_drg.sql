SELECT apr_drg_description AS drg_description, count(*) AS encounters, avg(coalesce(total_charges, 0)) AS avg_charge,
    count(*) FILTER (coalesce(total_charges, 0) = 0) AS zero_charge_encounters
FROM bills
GROUP BY ALL
