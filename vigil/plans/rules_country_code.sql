-- Dead-letter rows of the Country Code rules on member_records.country_code.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Country Code is missing' AS details, 'members' AS source_name,
       'country_code' AS field_name, country_code AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE country_code IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Country Code is not in the list of valid countries' AS details, 'members' AS source_name,
       'country_code' AS field_name, country_code AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM valid_countries WHERE code IS NOT NULL)
