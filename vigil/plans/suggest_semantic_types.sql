-- Suggested semantic type per column: the one candidate named by the column, kept when at least 20% of its values pass.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'transactions' AS source_name, 'txn_id' AS user_field, '' AS mapped_field
UNION ALL
SELECT 'transactions' AS source_name, 'customer_id' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT ((customer_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM txn_records WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)))) / nullif(count(customer_id), 0), 0) >= 0.2 THEN 'Customer ID' ELSE '' END AS mapped_field
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'email' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE email IS NOT NULL AND NOT ((email IS NOT NULL AND strpos(email, '@') = 0))) / nullif(count(email), 0), 0) >= 0.2 THEN 'Email Address' ELSE '' END AS mapped_field
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'phone' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE phone IS NOT NULL AND NOT ((phone IS NOT NULL AND length(phone) < 10))) / nullif(count(phone), 0), 0) >= 0.2 THEN 'Phone Number' ELSE '' END AS mapped_field
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'date_of_birth' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE date_of_birth IS NOT NULL AND NOT ((date_of_birth IS NOT NULL AND (NOT regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) > DATE '2024-12-31')))) / nullif(count(date_of_birth), 0), 0) >= 0.2 THEN 'Date of Birth' ELSE '' END AS mapped_field
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'postal_code' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE postal_code IS NOT NULL AND NOT ((postal_code IS NOT NULL AND postal_code NOT IN (SELECT postcode FROM valid_postcodes WHERE postcode IS NOT NULL)))) / nullif(count(postal_code), 0), 0) >= 0.2 THEN 'Postal Code' ELSE '' END AS mapped_field
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'transaction_date' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE transaction_date IS NOT NULL AND NOT ((transaction_date IS NOT NULL AND (NOT regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) < DATE '2023-12-31')))) / nullif(count(transaction_date), 0), 0) >= 0.2 THEN 'Transaction Date' ELSE '' END AS mapped_field
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'order_amount' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE order_amount IS NOT NULL AND NOT ((order_amount IS NOT NULL AND (NOT regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(order_amount) AS DECIMAL(38, 18)) <= 0)))) / nullif(count(order_amount), 0), 0) >= 0.2 THEN 'Order Amount' ELSE '' END AS mapped_field
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'product_code' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE product_code IS NOT NULL AND NOT ((product_code IS NOT NULL AND product_code NOT IN (SELECT code FROM valid_products WHERE code IS NOT NULL)))) / nullif(count(product_code), 0), 0) >= 0.2 THEN 'Product Code' ELSE '' END AS mapped_field
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'account_number' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE account_number IS NOT NULL AND NOT ((account_number IS NOT NULL AND account_number IN (SELECT account_number FROM txn_records WHERE account_number IS NOT NULL GROUP BY account_number HAVING count(*) > 1)) OR (account_number IS NOT NULL AND length(account_number) <> 10))) / nullif(count(account_number), 0), 0) >= 0.2 THEN 'Account Number' ELSE '' END AS mapped_field
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'quantity' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE quantity IS NOT NULL AND NOT ((quantity IS NOT NULL AND (NOT regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(quantity) AS DECIMAL(38, 18)) < 1)))) / nullif(count(quantity), 0), 0) >= 0.2 THEN 'Quantity' ELSE '' END AS mapped_field
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'currency_code' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE currency_code IS NOT NULL AND NOT ((currency_code IS NOT NULL AND currency_code NOT IN (SELECT code FROM valid_currencies WHERE code IS NOT NULL)))) / nullif(count(currency_code), 0), 0) >= 0.2 THEN 'Currency Code' ELSE '' END AS mapped_field
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'tax_rate' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE tax_rate IS NOT NULL AND NOT ((tax_rate IS NOT NULL AND (NOT regexp_full_match(trim(tax_rate), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(tax_rate) AS DECIMAL(38, 18)) < 0 OR TRY_CAST(trim(tax_rate) AS DECIMAL(38, 18)) > 100)))) / nullif(count(tax_rate), 0), 0) >= 0.2 THEN 'Tax Rate' ELSE '' END AS mapped_field
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'source_file' AS user_field, '' AS mapped_field
UNION ALL
SELECT 'transactions' AS source_name, 'ingested_at' AS user_field, '' AS mapped_field
UNION ALL
SELECT 'members' AS source_name, 'customer_id' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT ((customer_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM member_records WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)))) / nullif(count(customer_id), 0), 0) >= 0.2 THEN 'Customer ID' ELSE '' END AS mapped_field
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'customer_name' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE customer_name IS NOT NULL AND NOT ((customer_name IS NOT NULL AND NOT regexp_full_match(customer_name, '[A-Za-z ]+')))) / nullif(count(customer_name), 0), 0) >= 0.2 THEN 'Customer Name' ELSE '' END AS mapped_field
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'membership_status' AS user_field, '' AS mapped_field
UNION ALL
SELECT 'members' AS source_name, 'join_date' AS user_field, '' AS mapped_field
UNION ALL
SELECT 'members' AS source_name, 'last_purchase_date' AS user_field, '' AS mapped_field
UNION ALL
SELECT 'members' AS source_name, 'country_code' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE country_code IS NOT NULL AND NOT ((country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM valid_countries WHERE code IS NOT NULL)))) / nullif(count(country_code), 0), 0) >= 0.2 THEN 'Country Code' ELSE '' END AS mapped_field
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'website_url' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE website_url IS NOT NULL AND NOT ((website_url IS NOT NULL AND NOT regexp_full_match(website_url, '(https?|ftp)://[^\s/$.?#][\s\S][^\s]*')))) / nullif(count(website_url), 0), 0) >= 0.2 THEN 'Website URL' ELSE '' END AS mapped_field
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'age' AS user_field, CASE WHEN coalesce(count(*) FILTER (WHERE age IS NOT NULL AND NOT ((age IS NOT NULL AND (NOT regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(age) AS DECIMAL(38, 18)) < 0 OR TRY_CAST(trim(age) AS DECIMAL(38, 18)) > 120)))) / nullif(count(age), 0), 0) >= 0.2 THEN 'Age' ELSE '' END AS mapped_field
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'updated_at' AS user_field, '' AS mapped_field
