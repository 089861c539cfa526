-- Dead-letter rows of the Currency Code rules on invoice_docs.currency_code.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Currency Code is missing' AS details, 'invoices' AS source_name,
       'currency_code' AS field_name, currency_code AS field_value, 'invoice_number' AS record_identifier_name,
       CAST(invoice_number AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM invoice_docs
WHERE currency_code IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Currency Code is not in the list of valid currencies' AS details, 'invoices' AS source_name,
       'currency_code' AS field_name, currency_code AS field_value, 'invoice_number' AS record_identifier_name,
       CAST(invoice_number AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM invoice_docs
WHERE currency_code IS NOT NULL AND currency_code NOT IN (SELECT code FROM valid_currencies WHERE code IS NOT NULL)
