-- The landed CSV files, taken apart into one row per field. Line 0 is the header.
landed AS (
    SELECT 'discharges' AS dataset, file_name, arrived_at, content FROM discharge_files
    UNION ALL
    SELECT 'facilities', file_name, arrived_at, content FROM facility_files
),
csv_lines AS (
    SELECT dataset, file_name, unnest(lines) AS text, generate_subscripts(lines, 1) - 1 AS line
    FROM (
        SELECT dataset, file_name, [
            regexp_replace(text, '\r$', '')
            FOR text IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*")+')
            IF text <> chr(13)
        ] AS lines
        FROM landed
    )
),
csv_fields AS (
    SELECT * EXCLUDE (raw), if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS field
    FROM (
        SELECT dataset, file_name, line, unnest(fields) AS raw, generate_subscripts(fields, 1) AS slot
        FROM (SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields FROM csv_lines)
    )
),
discharge_columns AS (
    SELECT unnest([
        'facility_id', 'facility_name', 'health_service_area', 'hospital_county', 'operating_certificate_number',
        'permanent_facility_id', 'age_group', 'zip_code_3_digits', 'gender', 'race', 'ethnicity', 'length_of_stay',
        'type_of_admission', 'patient_disposition', 'discharge_year', 'ccs_diagnosis_code',
        'ccs_diagnosis_description', 'ccs_procedure_code', 'ccs_procedure_description', 'apr_drg_code',
        'apr_drg_description', 'apr_mdc_code', 'apr_mdc_description', 'apr_severity_of_illness_code',
        'apr_severity_of_illness_description', 'apr_risk_of_mortality', 'apr_medical_surgical_description',
        'payment_typology_1', 'payment_typology_2', 'payment_typology_3', 'emergency_department_indicator',
        'total_charges', 'total_costs', 'birth_weight', 'abortion_edit_indicator'
    ]) AS name
),
headers AS (
    SELECT *, name IN (FROM discharge_columns) AS is_known
    FROM (
        SELECT dataset, file_name, slot, field AS raw_name,
            lower(trim(regexp_replace(field, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS name
        FROM csv_fields
        WHERE line = 0
    )
),
file_facts AS (
    SELECT dataset, file_name, arrived_at, header_fields, coalesce(records, 0) AS records,
        coalesce(clash, false) AS clash, coalesce(clash OR NOT is_related, false) AS is_refused
    FROM landed
    LEFT JOIN (
        SELECT dataset, file_name, count(*) AS header_fields, count(*) > count(DISTINCT name) AS clash,
            bool_or(is_known) AS is_related
        FROM headers
        GROUP BY ALL
    ) USING (dataset, file_name)
    LEFT JOIN (SELECT dataset, file_name, max(line) AS records FROM csv_lines GROUP BY ALL) USING (dataset, file_name)
),
named_fields AS (
    SELECT dataset, file_name, arrived_at, is_refused, line, name, is_known, nullif(field, '') AS value
    FROM csv_fields JOIN headers USING (dataset, file_name, slot) JOIN file_facts USING (dataset, file_name)
    WHERE line > 0 AND NOT clash
),
accepted_fields AS (FROM named_fields WHERE dataset = 'discharges' AND NOT is_refused),
accepted_records AS (
    SELECT file_name, arrived_at, line, map_from_entries(list((name, value))) AS field,
        bool_or(NOT is_known AND value IS NOT NULL) AS is_rescued
    FROM accepted_fields
    GROUP BY ALL
)
