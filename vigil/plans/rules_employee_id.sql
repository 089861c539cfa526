-- Dead-letter rows of the Employee ID rules on staff_records.employee_id.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Employee ID is missing' AS details, 'staff' AS source_name,
       'employee_id' AS field_name, CAST(employee_id AS VARCHAR) AS field_value, 'employee_id' AS record_identifier_name,
       CAST(employee_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM staff_records
WHERE employee_id IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Uniqueness' AS check_type, 'Employee ID occurs in more than one row' AS details, 'staff' AS source_name,
       'employee_id' AS field_name, CAST(employee_id AS VARCHAR) AS field_value, 'employee_id' AS record_identifier_name,
       CAST(employee_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM staff_records
WHERE employee_id IS NOT NULL AND employee_id IN (SELECT employee_id FROM staff_records WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1)
