-- Dead-letter rows of the Hire Date rules on staff_records.hire_date.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Hire Date is missing' AS details, 'staff' AS source_name,
       'hire_date' AS field_name, CAST(hire_date AS VARCHAR) AS field_value, 'employee_id' AS record_identifier_name,
       CAST(employee_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM staff_records
WHERE hire_date IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Hire Date is not a valid date on or before the as-of date' AS details, 'staff' AS source_name,
       'hire_date' AS field_name, CAST(hire_date AS VARCHAR) AS field_value, 'employee_id' AS record_identifier_name,
       CAST(employee_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM staff_records
WHERE hire_date IS NOT NULL AND (false OR hire_date > DATE '2024-12-31')
