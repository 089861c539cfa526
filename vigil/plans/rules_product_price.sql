-- Dead-letter rows of the Product Price rules on every element of invoice_docs.lines.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
WITH invoice_lines AS (SELECT invoice_number, l.product_code AS product_code, l.quantity AS quantity, l.unit_price AS unit_price FROM (SELECT invoice_number, unnest(lines) AS l FROM invoice_docs))
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Product Price is missing' AS details, 'invoices' AS source_name,
       'lines.unit_price' AS field_name, CASE WHEN isnan(unit_price) THEN 'NaN' ELSE CAST(unit_price AS VARCHAR) END AS field_value, 'invoice_number' AS record_identifier_name,
       CAST(invoice_number AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM invoice_lines
WHERE unit_price IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Product Price is not a number of 0 or more' AS details, 'invoices' AS source_name,
       'lines.unit_price' AS field_name, CASE WHEN isnan(unit_price) THEN 'NaN' ELSE CAST(unit_price AS VARCHAR) END AS field_value, 'invoice_number' AS record_identifier_name,
       CAST(invoice_number AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM invoice_lines
WHERE unit_price IS NOT NULL AND (isnan(unit_price) OR unit_price < 0)
