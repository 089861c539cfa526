-- Dead-letter rows of the Date of Birth rules on txn_records.date_of_birth.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Date of Birth is missing' AS details, 'transactions' AS source_name,
       'date_of_birth' AS field_name, date_of_birth AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE date_of_birth IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Date of Birth is not a valid date on or before the as-of date' AS details, 'transactions' AS source_name,
       'date_of_birth' AS field_name, date_of_birth AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE date_of_birth IS NOT NULL AND (NOT regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) > DATE '2024-12-31')
