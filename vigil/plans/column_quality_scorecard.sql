-- Rows, NULLs, failing rows and pass rate per mapped column of the customer revenue job.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'transactions' AS source_name, 'email' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE email IS NULL OR (email IS NOT NULL AND strpos(email, '@') = 0)) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE email IS NULL OR (email IS NOT NULL AND strpos(email, '@') = 0)) / count(*) AS pass_rate
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'phone' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE phone IS NULL OR (phone IS NOT NULL AND length(phone) < 10)) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE phone IS NULL OR (phone IS NOT NULL AND length(phone) < 10)) / count(*) AS pass_rate
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'date_of_birth' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_of_birth IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE date_of_birth IS NULL OR (date_of_birth IS NOT NULL AND (NOT regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) > DATE '2024-12-31'))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE date_of_birth IS NULL OR (date_of_birth IS NOT NULL AND (NOT regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) > DATE '2024-12-31'))) / count(*) AS pass_rate
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'postal_code' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE postal_code IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE postal_code IS NULL OR (postal_code IS NOT NULL AND postal_code NOT IN (SELECT postcode FROM valid_postcodes WHERE postcode IS NOT NULL))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE postal_code IS NULL OR (postal_code IS NOT NULL AND postal_code NOT IN (SELECT postcode FROM valid_postcodes WHERE postcode IS NOT NULL))) / count(*) AS pass_rate
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'transaction_date' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE transaction_date IS NULL OR (transaction_date IS NOT NULL AND (NOT regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) < DATE '2023-12-31'))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE transaction_date IS NULL OR (transaction_date IS NOT NULL AND (NOT regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) < DATE '2023-12-31'))) / count(*) AS pass_rate
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'order_amount' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE order_amount IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE order_amount IS NULL OR (order_amount IS NOT NULL AND (NOT regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(order_amount) AS DECIMAL(38, 18)) <= 0))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE order_amount IS NULL OR (order_amount IS NOT NULL AND (NOT regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(order_amount) AS DECIMAL(38, 18)) <= 0))) / count(*) AS pass_rate
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'product_code' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE product_code IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE product_code IS NULL OR (product_code IS NOT NULL AND product_code NOT IN (SELECT code FROM valid_products WHERE code IS NOT NULL))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE product_code IS NULL OR (product_code IS NOT NULL AND product_code NOT IN (SELECT code FROM valid_products WHERE code IS NOT NULL))) / count(*) AS pass_rate
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'quantity' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE quantity IS NULL OR (quantity IS NOT NULL AND (NOT regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(quantity) AS DECIMAL(38, 18)) < 1))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE quantity IS NULL OR (quantity IS NOT NULL AND (NOT regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(quantity) AS DECIMAL(38, 18)) < 1))) / count(*) AS pass_rate
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'currency_code' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE currency_code IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE currency_code IS NULL OR (currency_code IS NOT NULL AND currency_code NOT IN (SELECT code FROM valid_currencies WHERE code IS NOT NULL))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE currency_code IS NULL OR (currency_code IS NOT NULL AND currency_code NOT IN (SELECT code FROM valid_currencies WHERE code IS NOT NULL))) / count(*) AS pass_rate
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'tax_rate' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE tax_rate IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE tax_rate IS NULL OR (tax_rate IS NOT NULL AND (NOT regexp_full_match(trim(tax_rate), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(tax_rate) AS DECIMAL(38, 18)) < 0 OR TRY_CAST(trim(tax_rate) AS DECIMAL(38, 18)) > 100))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE tax_rate IS NULL OR (tax_rate IS NOT NULL AND (NOT regexp_full_match(trim(tax_rate), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(tax_rate) AS DECIMAL(38, 18)) < 0 OR TRY_CAST(trim(tax_rate) AS DECIMAL(38, 18)) > 100))) / count(*) AS pass_rate
FROM txn_records
UNION ALL
SELECT 'members' AS source_name, 'customer_id' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR (customer_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM member_records WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE customer_id IS NULL OR (customer_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM member_records WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))) / count(*) AS pass_rate
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'customer_name' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE customer_name IS NULL OR (customer_name IS NOT NULL AND NOT regexp_full_match(customer_name, '[A-Za-z ]+'))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE customer_name IS NULL OR (customer_name IS NOT NULL AND NOT regexp_full_match(customer_name, '[A-Za-z ]+'))) / count(*) AS pass_rate
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'join_date' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE join_date IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE join_date IS NULL OR (join_date IS NOT NULL AND (NOT regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(join_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(join_date, '%d/%m/%Y') AS DATE) > DATE '2024-12-31'))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE join_date IS NULL OR (join_date IS NOT NULL AND (NOT regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(join_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(join_date, '%d/%m/%Y') AS DATE) > DATE '2024-12-31'))) / count(*) AS pass_rate
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'last_purchase_date' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE last_purchase_date IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE last_purchase_date IS NULL OR (last_purchase_date IS NOT NULL AND (NOT regexp_full_match(last_purchase_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(last_purchase_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(last_purchase_date, '%d/%m/%Y') AS DATE) < DATE '2023-12-31'))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE last_purchase_date IS NULL OR (last_purchase_date IS NOT NULL AND (NOT regexp_full_match(last_purchase_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(last_purchase_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(last_purchase_date, '%d/%m/%Y') AS DATE) < DATE '2023-12-31'))) / count(*) AS pass_rate
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'country_code' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE country_code IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE country_code IS NULL OR (country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM valid_countries WHERE code IS NOT NULL))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE country_code IS NULL OR (country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM valid_countries WHERE code IS NOT NULL))) / count(*) AS pass_rate
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'age' AS field_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE age IS NULL OR (age IS NOT NULL AND (NOT regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(age) AS DECIMAL(38, 18)) < 0 OR TRY_CAST(trim(age) AS DECIMAL(38, 18)) > 120))) AS BIGINT) AS failing_rows,
       1.0 - count(*) FILTER (WHERE age IS NULL OR (age IS NOT NULL AND (NOT regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(age) AS DECIMAL(38, 18)) < 0 OR TRY_CAST(trim(age) AS DECIMAL(38, 18)) > 120))) / count(*) AS pass_rate
FROM member_records
