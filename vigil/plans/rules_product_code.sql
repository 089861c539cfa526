-- Dead-letter rows of the Product Code rules on txn_records.product_code.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Product Code is missing' AS details, 'transactions' AS source_name,
       'product_code' AS field_name, product_code AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE product_code IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Product Code is not in the list of valid products' AS details, 'transactions' AS source_name,
       'product_code' AS field_name, product_code AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT code FROM valid_products WHERE code IS NOT NULL)
