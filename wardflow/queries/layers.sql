-- Bronze rows with typed amounts and stay, a standard gender, and their codes as whole numbers.
cleansed AS (
    SELECT * EXCLUDE (whole) REPLACE (if(trim(length_of_stay, ' ') = '120 +', 120, whole[1]) AS length_of_stay),
        whole[2] AS year, whole[3] AS diagnosis_code, whole[4] AS procedure_code, whole[5] AS drg_code,
        whole[6] AS mdc_code, whole[7] AS severity_code, whole[8] AS certificate, whole[9] AS grams,
        total_charges::DECIMAL(28, 6) AS charges, total_costs::DECIMAL(28, 6) AS costs,
        coalesce(payment_typology_1, 'Unknown') AS payer,
        concat_ws('_', age_group, gender, race, ethnicity, zip_code_3_digits) AS patient_id
    FROM (
        SELECT
            * REPLACE (
                try_cast(regexp_replace(total_charges, '[^0-9.-]', '', 'g') AS DOUBLE) AS total_charges,
                try_cast(regexp_replace(total_costs, '[^0-9.-]', '', 'g') AS DOUBLE) AS total_costs,
                CASE upper(trim(gender, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE gender END AS gender
            ),
            [
                if(regexp_full_match(text, ' *[+-]?[0-9]+ *'), try_cast(text AS INTEGER), NULL)
                FOR text IN [
                    length_of_stay, discharge_year, ccs_diagnosis_code, ccs_procedure_code, apr_drg_code,
                    apr_mdc_code, apr_severity_of_illness_code, operating_certificate_number, birth_weight
                ]
            ] AS whole
        FROM bronze
    )
),
keyed AS (
    SELECT *,
        (facility_id, age_group, gender) AS cohort,
        (facility_id, discharge_year, age_group, gender, ccs_diagnosis_code, apr_drg_code) AS short_key,
        (
            facility_id, operating_certificate_number, discharge_year, age_group, gender, race, ethnicity,
            zip_code_3_digits, ccs_diagnosis_code, ccs_procedure_code, length_of_stay
        ) AS merge_key,
        (
            facility_id, operating_certificate_number, discharge_year, age_group, gender, coalesce(race, 'Unknown'),
            coalesce(ethnicity, 'Unknown'), diagnosis_code, procedure_code, coalesce(total_charges, 0),
            coalesce(total_costs, 0), coalesce(length_of_stay, 0)
        ) AS bill_key,
        (
            merge_key, facility_name, health_service_area, hospital_county, permanent_facility_id, type_of_admission,
            patient_disposition, ccs_diagnosis_description, ccs_procedure_description, apr_drg_code,
            apr_drg_description, apr_mdc_code, apr_mdc_description, apr_severity_of_illness_code,
            apr_severity_of_illness_description, apr_risk_of_mortality, apr_medical_surgical_description,
            payment_typology_1, payment_typology_2, payment_typology_3, emergency_department_indicator,
            total_charges, total_costs, birth_weight, abortion_edit_indicator
        ) AS content,
        bronze_load_timestamp >= TIMESTAMP '2026-03-25' AS is_new
    FROM cleansed
),
silver AS (
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY snapshot, merge_key ORDER BY bronze_load_timestamp DESC, record_id DESC) = 1
),
bills AS (
    SELECT *,
        CASE
            WHEN facility_id IS NULL THEN 40
            WHEN total_charges > 0 AND total_costs > 0 AND coalesce(length_of_stay, 0) >= 0 THEN 100
            WHEN total_charges > 0 OR total_costs > 0 THEN 80
            ELSE 60
        END AS score
    FROM silver
    QUALIFY row_number() OVER (PARTITION BY snapshot, bill_key ORDER BY bronze_load_timestamp DESC, record_id DESC) = 1
),
-- Bills with the history of their cohort. Means pass through a decimal so that exact halves round away from zero.
gold AS (
    SELECT *,
        row_number() OVER so_far AS sequence_number,
        coalesce(sum(length_of_stay) OVER so_far, 0)::BIGINT AS running_stay,
        coalesce(round(sum(charges) OVER so_far, 2), 0) AS running_charges,
        coalesce(round(sum(costs) OVER so_far, 2), 0) AS running_costs,
        count(*) OVER lifetime AS cohort_rows,
        coalesce(round(sum(charges) OVER lifetime, 2), 0) AS cohort_charges,
        coalesce(round(sum(costs) OVER lifetime, 2), 0) AS cohort_costs,
        coalesce(round(sum(charges) OVER lifetime - sum(costs) OVER lifetime, 2), 0) AS cohort_margin,
        coalesce(round((avg(charges) OVER lifetime)::DECIMAL(30, 8), 2), 0) AS mean_charge,
        coalesce(round((avg(costs) OVER lifetime)::DECIMAL(30, 8), 2), 0) AS mean_cost,
        coalesce(round((avg(length_of_stay) OVER lifetime)::DECIMAL(30, 8), 2), 0) AS mean_stay,
        count(*) FILTER (type_of_admission = 'Emergency') OVER lifetime AS cohort_emergencies,
        count(*) FILTER (emergency_department_indicator = 'Y') OVER lifetime AS cohort_ed_visits,
        count(*) FILTER (patient_disposition = 'Home or Self Care') OVER lifetime AS cohort_home,
        count(*) FILTER (patient_disposition LIKE '%Skilled Nursing%') OVER lifetime AS cohort_nursing,
        count(*) FILTER (patient_disposition LIKE '%Hospital%') OVER lifetime AS cohort_transfers,
        count(*) FILTER (patient_disposition = 'Expired') OVER lifetime AS cohort_deaths,
        round((100 * cohort_home / cohort_rows)::DECIMAL(30, 10), 2) AS home_rate,
        coalesce(last_value(ccs_diagnosis_description IGNORE NULLS) OVER so_far, 'Not Specified') AS last_diagnosis,
        coalesce(last_value(diagnosis_code IGNORE NULLS) OVER so_far, 0) AS last_diagnosis_code,
        coalesce(last_value(ccs_procedure_description IGNORE NULLS) OVER so_far, 'NO PROC') AS last_procedure,
        coalesce(last_value(procedure_code IGNORE NULLS) OVER so_far, 0) AS last_procedure_code,
        coalesce(last_value(apr_drg_description IGNORE NULLS) OVER so_far, 'Not Specified') AS last_drg,
        coalesce(last_value(drg_code IGNORE NULLS) OVER so_far, 0) AS last_drg_code,
        coalesce(last_value(facility_name IGNORE NULLS) OVER so_far, 'Unknown Facility') AS last_facility_name,
        coalesce(last_value(patient_disposition IGNORE NULLS) OVER so_far, 'Unknown') AS last_disposition,
        coalesce(first_value(payment_typology_1 IGNORE NULLS) OVER so_far, 'Unknown') AS first_payer
    FROM bills
    WINDOW lifetime AS (PARTITION BY snapshot, cohort),
        so_far AS (PARTITION BY snapshot, cohort ORDER BY year NULLS FIRST, record_id ROWS UNBOUNDED PRECEDING)
),
-- The last row of each cohort, the last row of each of its years, and all rows with what held at the end of their year.
cohort_ends AS (FROM gold WHERE sequence_number = cohort_rows),
year_ends AS (FROM gold QUALIFY record_id = max(record_id) OVER (PARTITION BY cohort, year)),
gold_by_year AS (
    SELECT gold.*, year_ends.last_diagnosis AS most_recent_diagnosis, year_ends.first_payer AS mix_payer,
        year_ends.last_facility_name AS most_recent_facility_name
    FROM gold JOIN year_ends
        ON gold.cohort IS NOT DISTINCT FROM year_ends.cohort AND gold.year IS NOT DISTINCT FROM year_ends.year
),
directory AS (
    SELECT
        trim(facility_id, ' ') AS listed_id, trim(facility_name, ' ') AS facility_facility_name,
        trim(facility_type, ' ') AS facility_facility_type, trim(hospital_county, ' ') AS facility_hospital_county,
        trim(health_service_area, ' ') AS facility_health_service_area,
        trim(hospital_ownership, ' ') AS facility_hospital_ownership,
        if(total_beds SIMILAR TO ' *[+-]?[0-9]+ *', try_cast(total_beds AS INTEGER), NULL) AS facility_total_beds,
        trim(description, ' ') AS facility_description, trim(address, ' ') AS facility_address,
        trim(city, ' ') AS facility_city, trim(state, ' ') AS facility_state, trim(zip_code, ' ') AS facility_zip_code,
        trim(phone, ' ') AS facility_phone, record_id AS version_id,
        count(DISTINCT record_id) OVER (PARTITION BY listed_id) AS version_count
    FROM facilities
    WHERE facility_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listed_id ORDER BY bronze_load_timestamp DESC, record_id DESC) = 1
)
