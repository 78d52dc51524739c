WITH old_rows AS (
    FROM keyed WHERE NOT is_new
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY bronze_load_timestamp DESC, record_id DESC) = 1
),
new_rows AS (
    FROM keyed WHERE is_new
    QUALIFY row_number() OVER (PARTITION BY short_key ORDER BY bronze_load_timestamp DESC, record_id DESC) = 1
)
SELECT coalesce(n.record_id, o.record_id) AS record_id,
    CASE WHEN n.record_id IS NULL THEN 'kept' WHEN o.record_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    count(*) AS copies, facility_id, if(n.record_id IS NULL, o.total_charges, n.total_charges) AS total_charges
FROM old_rows AS o
FULL JOIN new_rows AS n USING (facility_id, discharge_year, age_group, gender, ccs_diagnosis_code, apr_drg_code)
GROUP BY ALL
