-- Dead-letter rows of one between check on member_records.age.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'age is not a number from 0 to 120' AS details, 'members' AS source_name,
       'age' AS field_name, age AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE age IS NOT NULL AND (NOT regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(age) AS DECIMAL(38, 18)) < 0 OR TRY_CAST(trim(age) AS DECIMAL(38, 18)) > 120)
