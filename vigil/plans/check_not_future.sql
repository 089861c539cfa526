-- Dead-letter rows of one not_future check on member_records.join_date.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'join_date is not a valid date on or before the as-of date' AS details, 'members' AS source_name,
       'join_date' AS field_name, join_date AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE join_date IS NOT NULL AND (NOT regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(join_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(join_date, '%d/%m/%Y') AS DATE) > DATE '2024-12-31')
