WITH stricter AS (
    SELECT DISTINCT record_id,
        [
            if(text SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', try_cast(text AS DOUBLE), NULL)
            FOR text IN [trim(translate(raw, '$,', ''), ' ') FOR raw IN [total_charges, total_costs]]
        ] AS amounts,
        if(length_of_stay SIMILAR TO ' *[+-]?[0-9]+ *', try_cast(length_of_stay AS INTEGER), NULL) AS stay,
        CASE
            WHEN lower(trim(gender, ' ')) IN ('m', 'male') THEN 'M'
            WHEN lower(trim(gender, ' ')) IN ('f', 'female') THEN 'F'
            ELSE 'U'
        END AS code
    FROM discharges
)
SELECT record_id, amounts[1] AS total_charges, amounts[2] AS total_costs, stay AS length_of_stay, code AS gender,
    amounts IS DISTINCT FROM [usual.total_charges, usual.total_costs] AS amounts_differ,
    stay IS DISTINCT FROM usual.length_of_stay AS stay_differs
FROM stricter
JOIN (SELECT DISTINCT record_id, total_charges, total_costs, length_of_stay FROM cleansed) AS usual USING (record_id)
