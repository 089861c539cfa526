-- Dead-letter rows of the Quantity rules on txn_records.quantity.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Quantity is missing' AS details, 'transactions' AS source_name,
       'quantity' AS field_name, quantity AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE quantity IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Quantity is not a number of 1 or more' AS details, 'transactions' AS source_name,
       'quantity' AS field_name, quantity AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE quantity IS NOT NULL AND (NOT regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(quantity) AS DECIMAL(38, 18)) < 1)
