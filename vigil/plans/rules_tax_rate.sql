-- Dead-letter rows of the Tax Rate rules on invoice_docs.tax_rate.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Tax Rate is missing' AS details, 'invoices' AS source_name,
       'tax_rate' AS field_name, CASE WHEN isnan(tax_rate) THEN 'NaN' ELSE CAST(tax_rate AS VARCHAR) END AS field_value, 'invoice_number' AS record_identifier_name,
       CAST(invoice_number AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM invoice_docs
WHERE tax_rate IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Tax Rate is not a number from 0 to 100' AS details, 'invoices' AS source_name,
       'tax_rate' AS field_name, CASE WHEN isnan(tax_rate) THEN 'NaN' ELSE CAST(tax_rate AS VARCHAR) END AS field_value, 'invoice_number' AS record_identifier_name,
       CAST(invoice_number AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM invoice_docs
WHERE tax_rate IS NOT NULL AND (isnan(tax_rate) OR tax_rate < 0 OR tax_rate > 100)
