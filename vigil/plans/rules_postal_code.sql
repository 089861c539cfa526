-- Dead-letter rows of the Postal Code rules on txn_records.postal_code.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Postal Code is missing' AS details, 'transactions' AS source_name,
       'postal_code' AS field_name, postal_code AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE postal_code IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Postal Code is not in the list of valid postcodes' AS details, 'transactions' AS source_name,
       'postal_code' AS field_name, postal_code AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE postal_code IS NOT NULL AND postal_code NOT IN (SELECT postcode FROM valid_postcodes WHERE postcode IS NOT NULL)
