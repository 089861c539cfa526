-- Dead-letter rows of one recent check on txn_records.transaction_date.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Timeliness' AS check_type, 'transaction_date is not a valid date within 12 months of the as-of date' AS details, 'transactions' AS source_name,
       'transaction_date' AS field_name, transaction_date AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE transaction_date IS NOT NULL AND (NOT regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) < DATE '2023-12-31')
