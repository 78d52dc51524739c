SELECT * RENAME (listed_id AS facility_id, version_id AS record_id) FROM directory
