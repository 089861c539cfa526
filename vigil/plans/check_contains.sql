-- Dead-letter rows of one contains check on txn_records.email.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'email does not contain ''@''' AS details, 'transactions' AS source_name,
       'email' AS field_name, email AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE email IS NOT NULL AND strpos(email, '@') = 0
