-- Dead-letter rows of the Account Number rules on txn_records.account_number.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Account Number is missing' AS details, 'transactions' AS source_name,
       'account_number' AS field_name, account_number AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE account_number IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Uniqueness' AS check_type, 'Account Number occurs in more than one row' AS details, 'transactions' AS source_name,
       'account_number' AS field_name, account_number AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE account_number IS NOT NULL AND account_number IN (SELECT account_number FROM txn_records WHERE account_number IS NOT NULL GROUP BY account_number HAVING count(*) > 1)
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Account Number does not have exactly 10 characters' AS details, 'transactions' AS source_name,
       'account_number' AS field_name, account_number AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE account_number IS NOT NULL AND length(account_number) <> 10
