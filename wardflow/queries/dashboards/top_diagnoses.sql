SELECT if(grouping(year) = 1, 'all', 'year_age') AS scope, year AS encounter_discharge_year,
    age_group AS patient_age_group,
    (row_number() OVER (
        PARTITION BY grouping(year), year, age_group ORDER BY count(*) DESC, ccs_diagnosis_description NULLS LAST
    ))::INTEGER AS position,
    ccs_diagnosis_description AS diagnosis, count(*) AS encounters
FROM bills
GROUP BY GROUPING SETS ((ccs_diagnosis_description), (ccs_diagnosis_description, year, age_group))
QUALIFY position <= 10
