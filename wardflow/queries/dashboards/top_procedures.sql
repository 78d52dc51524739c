SELECT (row_number() OVER (ORDER BY count(*) DESC, ccs_procedure_description NULLS LAST))::INTEGER AS position,
    ccs_procedure_description AS procedure_description, count(*) AS encounters
FROM bills
GROUP BY ccs_procedure_description
QUALIFY position <= 10
