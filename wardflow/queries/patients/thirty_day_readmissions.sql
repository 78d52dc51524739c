WITH stays AS (
    FROM discharges JOIN admissions USING (record_id)
    WHERE person_id IS NOT NULL AND discharge_date >= admission_date
    QUALIFY row_number() OVER (
        PARTITION BY person_id, facility_id, admission_date ORDER BY bronze_load_timestamp DESC, record_id DESC
    ) = 1
),
judged AS (
    SELECT person_id, admission_date,
        type_of_admission IN ('Emergency', 'Urgent') AND EXISTS (
            FROM stays AS other
            WHERE other.person_id = stay.person_id AND stay.admission_date - other.discharge_date BETWEEN 1 AND 30
        ) AND NOT EXISTS (
            FROM stays AS other
            WHERE other.person_id = stay.person_id AND other.discharge_date = stay.admission_date
                AND other.admission_date < other.discharge_date
        ) AS is_readmission
    FROM stays AS stay
)
SELECT person_id, count(*) AS hospitalisations, count(*) FILTER (is_readmission) AS readmissions,
    readmissions / hospitalisations AS readmission_rate,
    max(admission_date) FILTER (is_readmission) AS last_readmission_date, readmissions >= 2 AS flagged
FROM judged
GROUP BY person_id
