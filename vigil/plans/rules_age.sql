-- Dead-letter rows of the Age rules on staff_records.age.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Age is missing' AS details, 'staff' AS source_name,
       'age' AS field_name, CAST(age AS VARCHAR) AS field_value, 'employee_id' AS record_identifier_name,
       CAST(employee_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM staff_records
WHERE age IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Age is not a number from 0 to 120' AS details, 'staff' AS source_name,
       'age' AS field_name, CAST(age AS VARCHAR) AS field_value, 'employee_id' AS record_identifier_name,
       CAST(employee_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM staff_records
WHERE age IS NOT NULL AND (false OR age < 0 OR age > 120)
