-- Dead-letter rows of one pattern check on staff_records.ssn.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'ssn is not in ddd-dd-dddd form' AS details, 'staff' AS source_name,
       'ssn' AS field_name, ssn AS field_value, 'employee_id' AS record_identifier_name,
       CAST(employee_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM staff_records
WHERE ssn IS NOT NULL AND NOT regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}')
