-- Dead-letter rows of the ZIP Code rules on staff_records.zip_code.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'ZIP Code is missing' AS details, 'staff' AS source_name,
       'zip_code' AS field_name, zip_code AS field_value, 'employee_id' AS record_identifier_name,
       CAST(employee_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM staff_records
WHERE zip_code IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'ZIP Code is not exactly five digits' AS details, 'staff' AS source_name,
       'zip_code' AS field_name, zip_code AS field_value, 'employee_id' AS record_identifier_name,
       CAST(employee_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM staff_records
WHERE zip_code IS NOT NULL AND NOT regexp_full_match(zip_code, '[0-9]{5}')
