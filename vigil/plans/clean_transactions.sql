-- Transactions whose txn_id has no transactions violation.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
WITH tx_dl AS (
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Email Address is missing' AS details, 'transactions' AS source_name,
       'email' AS field_name, email AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE email IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Email Address has no @' AS details, 'transactions' AS source_name,
       'email' AS field_name, email AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE email IS NOT NULL AND strpos(email, '@') = 0
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Phone Number is missing' AS details, 'transactions' AS source_name,
       'phone' AS field_name, phone AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE phone IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Phone Number has fewer than 10 characters' AS details, 'transactions' AS source_name,
       'phone' AS field_name, phone AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE phone IS NOT NULL AND length(phone) < 10
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Date of Birth is missing' AS details, 'transactions' AS source_name,
       'date_of_birth' AS field_name, date_of_birth AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE date_of_birth IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Date of Birth is not a valid date on or before the as-of date' AS details, 'transactions' AS source_name,
       'date_of_birth' AS field_name, date_of_birth AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE date_of_birth IS NOT NULL AND (NOT regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) > DATE '2024-12-31')
UNION ALL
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
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Transaction Date is missing' AS details, 'transactions' AS source_name,
       'transaction_date' AS field_name, transaction_date AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE transaction_date IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Timeliness' AS check_type, 'Transaction Date is not a valid date within one year of the as-of date' AS details, 'transactions' AS source_name,
       'transaction_date' AS field_name, transaction_date AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE transaction_date IS NOT NULL AND (NOT regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) < DATE '2023-12-31')
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Order Amount is missing' AS details, 'transactions' AS source_name,
       'order_amount' AS field_name, order_amount AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE order_amount IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Order Amount is not a number above 0' AS details, 'transactions' AS source_name,
       'order_amount' AS field_name, order_amount AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE order_amount IS NOT NULL AND (NOT regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(order_amount) AS DECIMAL(38, 18)) <= 0)
UNION ALL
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
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Quantity is missing' AS details, 'transactions' AS source_name,
       'quantity' AS field_name, quantity AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE quantity IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Quantity is not a number of 1 or more' AS details, 'transactions' AS source_name,
       'quantity' AS field_name, quantity AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE quantity IS NOT NULL AND (NOT regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(quantity) AS DECIMAL(38, 18)) < 1)
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Currency Code is missing' AS details, 'transactions' AS source_name,
       'currency_code' AS field_name, currency_code AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE currency_code IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Currency Code is not in the list of valid currencies' AS details, 'transactions' AS source_name,
       'currency_code' AS field_name, currency_code AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE currency_code IS NOT NULL AND currency_code NOT IN (SELECT code FROM valid_currencies WHERE code IS NOT NULL)
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Tax Rate is missing' AS details, 'transactions' AS source_name,
       'tax_rate' AS field_name, tax_rate AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE tax_rate IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Tax Rate is not a number from 0 to 100' AS details, 'transactions' AS source_name,
       'tax_rate' AS field_name, tax_rate AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE tax_rate IS NOT NULL AND (NOT regexp_full_match(trim(tax_rate), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(tax_rate) AS DECIMAL(38, 18)) < 0 OR TRY_CAST(trim(tax_rate) AS DECIMAL(38, 18)) > 100)
),
clean_transactions AS (
  SELECT * FROM txn_records t WHERE NOT EXISTS (
    SELECT 1 FROM tx_dl WHERE tx_dl.record_identifier_value IS NOT DISTINCT FROM CAST(t.txn_id AS VARCHAR)))
SELECT * FROM clean_transactions
