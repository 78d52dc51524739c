WITH newest AS (
    SELECT dataset, file_name FROM file_facts
    WHERE dataset = 'facilities' AND header_fields > 0 AND NOT clash
    ORDER BY arrived_at DESC, file_name DESC
    LIMIT 1
),
records AS (
    SELECT file_name, map_from_entries(list((name, value))) AS field
    FROM named_fields JOIN newest USING (dataset, file_name)
    GROUP BY file_name, line
)
SELECT field['facility_id'] AS facility_id, field['facility_name'] AS facility_name,
    field['facility_type'] AS facility_type, field['hospital_county'] AS hospital_county,
    field['health_service_area'] AS health_service_area, field['hospital_ownership'] AS hospital_ownership,
    field['total_beds'] AS total_beds, field['description'] AS description, field['address'] AS address,
    field['city'] AS city, field['state'] AS state, field['zip_code'] AS zip_code, field['phone'] AS phone,
    file_name AS source_file,
    (
        SELECT coalesce(list(name ORDER BY name), []) FROM headers JOIN newest USING (dataset, file_name)
        WHERE name NOT IN (
            'facility_id', 'facility_name', 'facility_type', 'hospital_county', 'health_service_area',
            'hospital_ownership', 'total_beds', 'description', 'address', 'city', 'state', 'zip_code', 'phone'
        )
    ) AS extra_columns
FROM records
