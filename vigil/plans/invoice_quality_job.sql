-- Clean invoices (no header or line violation) totalled per currency.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
WITH invoice_lines AS (SELECT invoice_number, l.product_code AS product_code, l.quantity AS quantity, l.unit_price AS unit_price FROM (SELECT invoice_number, unnest(lines) AS l FROM invoice_docs)),
inv_dl AS (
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
UNION ALL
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
UNION ALL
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
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Product Code is missing' AS details, 'invoices' AS source_name,
       'lines.product_code' AS field_name, product_code AS field_value, 'invoice_number' AS record_identifier_name,
       CAST(invoice_number AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM invoice_lines
WHERE product_code IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Product Code is not in the list of valid products' AS details, 'invoices' AS source_name,
       'lines.product_code' AS field_name, product_code AS field_value, 'invoice_number' AS record_identifier_name,
       CAST(invoice_number AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM invoice_lines
WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT code FROM valid_products WHERE code IS NOT NULL)
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Quantity is missing' AS details, 'invoices' AS source_name,
       'lines.quantity' AS field_name, CAST(quantity AS VARCHAR) AS field_value, 'invoice_number' AS record_identifier_name,
       CAST(invoice_number AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM invoice_lines
WHERE quantity IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Quantity is not a number of 1 or more' AS details, 'invoices' AS source_name,
       'lines.quantity' AS field_name, CAST(quantity AS VARCHAR) AS field_value, 'invoice_number' AS record_identifier_name,
       CAST(invoice_number AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM invoice_lines
WHERE quantity IS NOT NULL AND (false OR quantity < 1)
UNION ALL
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
),
clean AS (SELECT * FROM invoice_docs i WHERE NOT EXISTS (
  SELECT 1 FROM inv_dl WHERE inv_dl.record_identifier_value IS NOT DISTINCT FROM i.invoice_number))
SELECT currency_code, CAST(count(*) AS BIGINT) AS invoices, CAST(sum(coalesce(len(lines), 0)) AS BIGINT) AS lines,
       CAST(sum(coalesce(list_sum(list_transform(lines, lambda x: x.quantity * x.unit_price)), 0.0)) AS DOUBLE) AS net_amount,
       CAST(sum(coalesce(list_sum(list_transform(lines, lambda x: x.quantity * x.unit_price * (1.0 + tax_rate / 100.0))), 0.0)) AS DOUBLE) AS gross_amount
FROM clean GROUP BY currency_code
