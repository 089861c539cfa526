-- txn_ids delivered more than once.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT txn_id, CAST(count(*) AS BIGINT) AS deliveries,
  CAST(count(DISTINCT (customer_id, email, phone, date_of_birth, postal_code, transaction_date, order_amount, product_code, account_number, quantity, currency_code, tax_rate)) AS BIGINT) AS versions,
  count(DISTINCT order_amount) > 1 AS amount_changed, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM txn_records GROUP BY txn_id HAVING count(*) > 1
