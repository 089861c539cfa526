-- Dead-letter rows of one in_lookup check on txn_records.currency_code.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'currency_code is not in valid_currencies.code' AS details, 'transactions' AS source_name,
       'currency_code' AS field_name, currency_code AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE currency_code IS NOT NULL AND currency_code NOT IN (SELECT code FROM valid_currencies WHERE code IS NOT NULL)
