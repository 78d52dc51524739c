SELECT
    (row_number() OVER (ORDER BY sum(cohort_nursing) DESC, ccs_diagnosis_description NULLS LAST))::INTEGER AS position,
    ccs_diagnosis_description AS diagnosis, sum(cohort_nursing)::BIGINT AS snf_transfer_sum,
    count(*) FILTER (patient_disposition LIKE '%Skilled Nursing%') AS own_transfers
FROM gold
GROUP BY ccs_diagnosis_description
QUALIFY position <= 10
