WITH scoped AS (
    SELECT unnest(if(year = 2024, ['all', '2024'], ['all'])) AS scope, charges, age_group, gender,
        coalesce(race, 'Unknown') AS race, coalesce(ethnicity, 'Unknown') AS ethnicity, payer AS payment_typology_1,
        health_service_area, apr_severity_of_illness_description
    FROM bills
),
labels AS (
    SELECT scope, dimension, label, count(*) AS size, sum(charges) AS charges,
        round((100 * count(*) / sum(count(*)) OVER (PARTITION BY scope, dimension))::DECIMAL(30, 10), 1) AS share
    FROM scoped UNPIVOT INCLUDE NULLS (label FOR dimension IN (COLUMNS(* EXCLUDE (scope, charges))))
    GROUP BY scope, dimension, label
)
SELECT scope, dimension, count(*) AS group_count, sum(size)::BIGINT AS encounters,
    coalesce(sum(charges), 0)::DOUBLE AS total_charges, sum(share)::DOUBLE AS share_sum,
    sum(if(trim(label, ' ') <> '', 0, size))::BIGINT AS unlabelled_rows, unlabelled_rows = 0 AS labels_ok
FROM labels
GROUP BY scope, dimension
