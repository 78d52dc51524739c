SELECT file_name AS source_file, field['facility_id'] AS facility_id, field['discharge_year'] AS discharge_year,
    field['total_charges'] AS total_charges, name AS rescued_column, value AS rescued_value
FROM accepted_records JOIN accepted_fields USING (file_name, line)
WHERE NOT is_known AND value IS NOT NULL
