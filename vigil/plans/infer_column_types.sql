-- Narrowest logical type of every column of the two file sources.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'transactions' AS source_name, 'txn_id' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(CAST(txn_id AS VARCHAR)) IS NOT NULL AND trim(CAST(txn_id AS VARCHAR)) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(CAST(txn_id AS VARCHAR)) IS NOT NULL AND trim(CAST(txn_id AS VARCHAR)) <> '' AND NOT regexp_full_match(trim(CAST(txn_id AS VARCHAR)), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(CAST(txn_id AS VARCHAR)) IS NOT NULL AND trim(CAST(txn_id AS VARCHAR)) <> '' AND NOT regexp_full_match(trim(CAST(txn_id AS VARCHAR)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(CAST(txn_id AS VARCHAR)) IS NOT NULL AND trim(CAST(txn_id AS VARCHAR)) <> '' AND lower(trim(CAST(txn_id AS VARCHAR))) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'customer_id' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(customer_id) IS NOT NULL AND trim(customer_id) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(customer_id) IS NOT NULL AND trim(customer_id) <> '' AND NOT regexp_full_match(trim(customer_id), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(customer_id) IS NOT NULL AND trim(customer_id) <> '' AND NOT regexp_full_match(trim(customer_id), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(customer_id) IS NOT NULL AND trim(customer_id) <> '' AND lower(trim(customer_id)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'email' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(email) IS NOT NULL AND trim(email) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(email) IS NOT NULL AND trim(email) <> '' AND NOT regexp_full_match(trim(email), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(email) IS NOT NULL AND trim(email) <> '' AND NOT regexp_full_match(trim(email), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(email) IS NOT NULL AND trim(email) <> '' AND lower(trim(email)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'phone' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(phone) IS NOT NULL AND trim(phone) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(phone) IS NOT NULL AND trim(phone) <> '' AND NOT regexp_full_match(trim(phone), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(phone) IS NOT NULL AND trim(phone) <> '' AND NOT regexp_full_match(trim(phone), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(phone) IS NOT NULL AND trim(phone) <> '' AND lower(trim(phone)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'date_of_birth' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(date_of_birth) IS NOT NULL AND trim(date_of_birth) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(date_of_birth) IS NOT NULL AND trim(date_of_birth) <> '' AND NOT regexp_full_match(trim(date_of_birth), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(date_of_birth) IS NOT NULL AND trim(date_of_birth) <> '' AND NOT regexp_full_match(trim(date_of_birth), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(date_of_birth) IS NOT NULL AND trim(date_of_birth) <> '' AND lower(trim(date_of_birth)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'postal_code' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(postal_code) IS NOT NULL AND trim(postal_code) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(postal_code) IS NOT NULL AND trim(postal_code) <> '' AND NOT regexp_full_match(trim(postal_code), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(postal_code) IS NOT NULL AND trim(postal_code) <> '' AND NOT regexp_full_match(trim(postal_code), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(postal_code) IS NOT NULL AND trim(postal_code) <> '' AND lower(trim(postal_code)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'transaction_date' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(transaction_date) IS NOT NULL AND trim(transaction_date) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(transaction_date) IS NOT NULL AND trim(transaction_date) <> '' AND NOT regexp_full_match(trim(transaction_date), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(transaction_date) IS NOT NULL AND trim(transaction_date) <> '' AND NOT regexp_full_match(trim(transaction_date), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(transaction_date) IS NOT NULL AND trim(transaction_date) <> '' AND lower(trim(transaction_date)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'order_amount' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(order_amount) IS NOT NULL AND trim(order_amount) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(order_amount) IS NOT NULL AND trim(order_amount) <> '' AND NOT regexp_full_match(trim(order_amount), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(order_amount) IS NOT NULL AND trim(order_amount) <> '' AND NOT regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(order_amount) IS NOT NULL AND trim(order_amount) <> '' AND lower(trim(order_amount)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'product_code' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(product_code) IS NOT NULL AND trim(product_code) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(product_code) IS NOT NULL AND trim(product_code) <> '' AND NOT regexp_full_match(trim(product_code), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(product_code) IS NOT NULL AND trim(product_code) <> '' AND NOT regexp_full_match(trim(product_code), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(product_code) IS NOT NULL AND trim(product_code) <> '' AND lower(trim(product_code)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'account_number' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(account_number) IS NOT NULL AND trim(account_number) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(account_number) IS NOT NULL AND trim(account_number) <> '' AND NOT regexp_full_match(trim(account_number), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(account_number) IS NOT NULL AND trim(account_number) <> '' AND NOT regexp_full_match(trim(account_number), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(account_number) IS NOT NULL AND trim(account_number) <> '' AND lower(trim(account_number)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'quantity' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(quantity) IS NOT NULL AND trim(quantity) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(quantity) IS NOT NULL AND trim(quantity) <> '' AND NOT regexp_full_match(trim(quantity), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(quantity) IS NOT NULL AND trim(quantity) <> '' AND NOT regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(quantity) IS NOT NULL AND trim(quantity) <> '' AND lower(trim(quantity)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'currency_code' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(currency_code) IS NOT NULL AND trim(currency_code) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(currency_code) IS NOT NULL AND trim(currency_code) <> '' AND NOT regexp_full_match(trim(currency_code), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(currency_code) IS NOT NULL AND trim(currency_code) <> '' AND NOT regexp_full_match(trim(currency_code), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(currency_code) IS NOT NULL AND trim(currency_code) <> '' AND lower(trim(currency_code)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'tax_rate' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(tax_rate) IS NOT NULL AND trim(tax_rate) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(tax_rate) IS NOT NULL AND trim(tax_rate) <> '' AND NOT regexp_full_match(trim(tax_rate), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(tax_rate) IS NOT NULL AND trim(tax_rate) <> '' AND NOT regexp_full_match(trim(tax_rate), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(tax_rate) IS NOT NULL AND trim(tax_rate) <> '' AND lower(trim(tax_rate)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'source_file' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(source_file) IS NOT NULL AND trim(source_file) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(source_file) IS NOT NULL AND trim(source_file) <> '' AND NOT regexp_full_match(trim(source_file), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(source_file) IS NOT NULL AND trim(source_file) <> '' AND NOT regexp_full_match(trim(source_file), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(source_file) IS NOT NULL AND trim(source_file) <> '' AND lower(trim(source_file)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'transactions' AS source_name, 'ingested_at' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) IS NOT NULL AND trim(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) IS NOT NULL AND trim(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) <> '' AND NOT regexp_full_match(trim(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) IS NOT NULL AND trim(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) <> '' AND NOT regexp_full_match(trim(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) IS NOT NULL AND trim(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) <> '' AND lower(trim(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f'))) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM txn_records
UNION ALL
SELECT 'members' AS source_name, 'customer_id' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(customer_id) IS NOT NULL AND trim(customer_id) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(customer_id) IS NOT NULL AND trim(customer_id) <> '' AND NOT regexp_full_match(trim(customer_id), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(customer_id) IS NOT NULL AND trim(customer_id) <> '' AND NOT regexp_full_match(trim(customer_id), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(customer_id) IS NOT NULL AND trim(customer_id) <> '' AND lower(trim(customer_id)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'customer_name' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(customer_name) IS NOT NULL AND trim(customer_name) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(customer_name) IS NOT NULL AND trim(customer_name) <> '' AND NOT regexp_full_match(trim(customer_name), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(customer_name) IS NOT NULL AND trim(customer_name) <> '' AND NOT regexp_full_match(trim(customer_name), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(customer_name) IS NOT NULL AND trim(customer_name) <> '' AND lower(trim(customer_name)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'membership_status' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(membership_status) IS NOT NULL AND trim(membership_status) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(membership_status) IS NOT NULL AND trim(membership_status) <> '' AND NOT regexp_full_match(trim(membership_status), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(membership_status) IS NOT NULL AND trim(membership_status) <> '' AND NOT regexp_full_match(trim(membership_status), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(membership_status) IS NOT NULL AND trim(membership_status) <> '' AND lower(trim(membership_status)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'join_date' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(join_date) IS NOT NULL AND trim(join_date) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(join_date) IS NOT NULL AND trim(join_date) <> '' AND NOT regexp_full_match(trim(join_date), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(join_date) IS NOT NULL AND trim(join_date) <> '' AND NOT regexp_full_match(trim(join_date), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(join_date) IS NOT NULL AND trim(join_date) <> '' AND lower(trim(join_date)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'last_purchase_date' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(last_purchase_date) IS NOT NULL AND trim(last_purchase_date) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(last_purchase_date) IS NOT NULL AND trim(last_purchase_date) <> '' AND NOT regexp_full_match(trim(last_purchase_date), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(last_purchase_date) IS NOT NULL AND trim(last_purchase_date) <> '' AND NOT regexp_full_match(trim(last_purchase_date), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(last_purchase_date) IS NOT NULL AND trim(last_purchase_date) <> '' AND lower(trim(last_purchase_date)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'country_code' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(country_code) IS NOT NULL AND trim(country_code) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(country_code) IS NOT NULL AND trim(country_code) <> '' AND NOT regexp_full_match(trim(country_code), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(country_code) IS NOT NULL AND trim(country_code) <> '' AND NOT regexp_full_match(trim(country_code), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(country_code) IS NOT NULL AND trim(country_code) <> '' AND lower(trim(country_code)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'website_url' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(website_url) IS NOT NULL AND trim(website_url) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(website_url) IS NOT NULL AND trim(website_url) <> '' AND NOT regexp_full_match(trim(website_url), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(website_url) IS NOT NULL AND trim(website_url) <> '' AND NOT regexp_full_match(trim(website_url), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(website_url) IS NOT NULL AND trim(website_url) <> '' AND lower(trim(website_url)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'age' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(age) IS NOT NULL AND trim(age) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(age) IS NOT NULL AND trim(age) <> '' AND NOT regexp_full_match(trim(age), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(age) IS NOT NULL AND trim(age) <> '' AND NOT regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(age) IS NOT NULL AND trim(age) <> '' AND lower(trim(age)) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM member_records
UNION ALL
SELECT 'members' AS source_name, 'updated_at' AS field,
  CASE WHEN count(*) FILTER (WHERE trim(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) IS NOT NULL AND trim(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) <> '') = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) IS NOT NULL AND trim(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) <> '' AND NOT regexp_full_match(trim(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')), '[+-]?[0-9]+')) = 0 THEN 'integer'
       WHEN count(*) FILTER (WHERE trim(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) IS NOT NULL AND trim(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) <> '' AND NOT regexp_full_match(trim(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'float'
       WHEN count(*) FILTER (WHERE trim(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) IS NOT NULL AND trim(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) <> '' AND lower(trim(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'))) NOT IN ('true', 'false')) = 0 THEN 'boolean'
       ELSE 'text' END AS dtype
FROM member_records
