-- Dead-letter rows of the Customer Name rules on member_records.customer_name.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Customer Name is missing' AS details, 'members' AS source_name,
       'customer_name' AS field_name, customer_name AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE customer_name IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Customer Name has characters other than ASCII letters and spaces' AS details, 'members' AS source_name,
       'customer_name' AS field_name, customer_name AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE customer_name IS NOT NULL AND NOT regexp_full_match(customer_name, '[A-Za-z ]+')
