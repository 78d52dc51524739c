SELECT bronze_load_timestamp::DATE AS load_date, facility_id, count(*) AS total_rows,
    count(*) - least(
        count(facility_id), count(facility_name), count(discharge_year), count(age_group), count(gender),
        count(patient_disposition)
    ) AS max_null_rows,
    count(*) FILTER (total_charges < 0) AS negative_charges, count(*) FILTER (total_costs < 0) AS negative_costs,
    20 * max_null_rows > total_rows OR 200 * greatest(negative_charges, negative_costs) > total_rows AS alert
FROM cleansed
GROUP BY load_date, facility_id
