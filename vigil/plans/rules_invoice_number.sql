-- Dead-letter rows of the Invoice Number rules on invoice_docs.invoice_number.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Invoice Number is missing' AS details, 'invoices' AS source_name,
       'invoice_number' AS field_name, invoice_number AS field_value, 'invoice_number' AS record_identifier_name,
       CAST(invoice_number AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM invoice_docs
WHERE invoice_number IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Uniqueness' AS check_type, 'Invoice Number occurs in more than one row' AS details, 'invoices' AS source_name,
       'invoice_number' AS field_name, invoice_number AS field_value, 'invoice_number' AS record_identifier_name,
       CAST(invoice_number AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM invoice_docs
WHERE invoice_number IS NOT NULL AND invoice_number IN (SELECT invoice_number FROM invoice_docs WHERE invoice_number IS NOT NULL GROUP BY invoice_number HAVING count(*) > 1)
