-- Rows, rows failing any transaction rule, and pass rate per landed file.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (email IS NULL OR (email IS NOT NULL AND strpos(email, '@') = 0)) OR (phone IS NULL OR (phone IS NOT NULL AND length(phone) < 10)) OR (date_of_birth IS NULL OR (date_of_birth IS NOT NULL AND (NOT regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) > DATE '2024-12-31'))) OR (postal_code IS NULL OR (postal_code IS NOT NULL AND postal_code NOT IN (SELECT postcode FROM valid_postcodes WHERE postcode IS NOT NULL))) OR (transaction_date IS NULL OR (transaction_date IS NOT NULL AND (NOT regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) < DATE '2023-12-31'))) OR (order_amount IS NULL OR (order_amount IS NOT NULL AND (NOT regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(order_amount) AS DECIMAL(38, 18)) <= 0))) OR (product_code IS NULL OR (product_code IS NOT NULL AND product_code NOT IN (SELECT code FROM valid_products WHERE code IS NOT NULL))) OR (quantity IS NULL OR (quantity IS NOT NULL AND (NOT regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(quantity) AS DECIMAL(38, 18)) < 1))) OR (currency_code IS NULL OR (currency_code IS NOT NULL AND currency_code NOT IN (SELECT code FROM valid_currencies WHERE code IS NOT NULL))) OR (tax_rate IS NULL OR (tax_rate IS NOT NULL AND (NOT regexp_full_match(trim(tax_rate), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(tax_rate) AS DECIMAL(38, 18)) < 0 OR TRY_CAST(trim(tax_rate) AS DECIMAL(38, 18)) > 100)))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE (email IS NULL OR (email IS NOT NULL AND strpos(email, '@') = 0)) OR (phone IS NULL OR (phone IS NOT NULL AND length(phone) < 10)) OR (date_of_birth IS NULL OR (date_of_birth IS NOT NULL AND (NOT regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) > DATE '2024-12-31'))) OR (postal_code IS NULL OR (postal_code IS NOT NULL AND postal_code NOT IN (SELECT postcode FROM valid_postcodes WHERE postcode IS NOT NULL))) OR (transaction_date IS NULL OR (transaction_date IS NOT NULL AND (NOT regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) < DATE '2023-12-31'))) OR (order_amount IS NULL OR (order_amount IS NOT NULL AND (NOT regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(order_amount) AS DECIMAL(38, 18)) <= 0))) OR (product_code IS NULL OR (product_code IS NOT NULL AND product_code NOT IN (SELECT code FROM valid_products WHERE code IS NOT NULL))) OR (quantity IS NULL OR (quantity IS NOT NULL AND (NOT regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(quantity) AS DECIMAL(38, 18)) < 1))) OR (currency_code IS NULL OR (currency_code IS NOT NULL AND currency_code NOT IN (SELECT code FROM valid_currencies WHERE code IS NOT NULL))) OR (tax_rate IS NULL OR (tax_rate IS NOT NULL AND (NOT regexp_full_match(trim(tax_rate), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(tax_rate) AS DECIMAL(38, 18)) < 0 OR TRY_CAST(trim(tax_rate) AS DECIMAL(38, 18)) > 100)))) / count(*) AS pass_rate
FROM txn_records GROUP BY source_file
