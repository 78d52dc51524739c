WITH stays AS (
    SELECT patient_id, year,
        type_of_admission IN ('Emergency', 'Urgent') AND diagnosis_code IS NOT NULL
        AND year::BIGINT - lag(year) OVER (PARTITION BY patient_id, diagnosis_code ORDER BY year, record_id) <= 1
            AS is_readmission
    FROM bills
),
people AS (
    SELECT patient_id AS patient_surrogate_id, count(*) AS encounters, count(*) FILTER (is_readmission) AS readmissions,
        max(year) FILTER (is_readmission) AS last_readmission_year
    FROM stays
    GROUP BY ALL
)
SELECT *, readmissions / encounters AS readmission_rate,
    sum(readmissions) OVER peers / sum(encounters) OVER peers AS peer_rate,
    coalesce(
        (readmissions - encounters * peer_rate) / nullif(sqrt(encounters * peer_rate * (1 - peer_rate)), 0), 0
    ) AS deviations,
    readmissions >= 2 AND deviations >= 2 AS flagged
FROM people
WINDOW peers AS (PARTITION BY floor(log2(encounters)))
