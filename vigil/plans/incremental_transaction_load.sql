-- Latest version of each transaction by txn_id after all loads.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT txn_id, customer_id, email, phone, date_of_birth, postal_code, transaction_date, order_amount, product_code, account_number, quantity, currency_code, tax_rate, source_file, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, order_amount DESC NULLS LAST, CAST(txn_id AS VARCHAR) DESC NULLS LAST, CAST(customer_id AS VARCHAR) DESC NULLS LAST, CAST(email AS VARCHAR) DESC NULLS LAST, CAST(phone AS VARCHAR) DESC NULLS LAST, CAST(date_of_birth AS VARCHAR) DESC NULLS LAST, CAST(postal_code AS VARCHAR) DESC NULLS LAST, CAST(transaction_date AS VARCHAR) DESC NULLS LAST, CAST(product_code AS VARCHAR) DESC NULLS LAST, CAST(account_number AS VARCHAR) DESC NULLS LAST, CAST(quantity AS VARCHAR) DESC NULLS LAST, CAST(currency_code AS VARCHAR) DESC NULLS LAST, CAST(tax_rate AS VARCHAR) DESC NULLS LAST) AS rn
  FROM txn_records WHERE txn_id IS NOT NULL) WHERE rn = 1
