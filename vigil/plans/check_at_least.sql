-- Dead-letter rows of one at_least check on staff_records.salary.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'salary is not a number of 0 or more' AS details, 'staff' AS source_name,
       'salary' AS field_name, CAST(salary AS VARCHAR) AS field_value, 'employee_id' AS record_identifier_name,
       CAST(employee_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM staff_records
WHERE salary IS NOT NULL AND (false OR salary < 0)
