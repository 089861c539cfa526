-- Transactions with an equal charge of the same customer in the 24 hours before.
-- DuckDB; every table is a view under its own name.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, order_amount DESC NULLS LAST, customer_id DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, date_of_birth DESC NULLS LAST, postal_code DESC NULLS LAST, transaction_date DESC NULLS LAST, product_code DESC NULLS LAST, account_number DESC NULLS LAST, quantity DESC NULLS LAST, currency_code DESC NULLS LAST, tax_rate DESC NULLS LAST) AS rn
  FROM txn_records WHERE txn_id IS NOT NULL
), charges AS (
  SELECT *, CAST(trim(order_amount) AS DECIMAL(38, 18)) AS amount FROM latest
  WHERE rn = 1 AND regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\.[0-9]+)?') AND CAST(trim(order_amount) AS DECIMAL(38, 18)) > 0
    AND customer_id IS NOT NULL AND currency_code IS NOT NULL
), ordered AS (
  SELECT *, lag(txn_id) OVER w AS previous_txn_id, lag(ingested_at) OVER w AS previous_at
  FROM charges WINDOW w AS (PARTITION BY customer_id, currency_code, amount ORDER BY ingested_at, txn_id)
)
SELECT txn_id, customer_id, order_amount, previous_txn_id, CAST(floor((epoch_us(ingested_at) - epoch_us(previous_at)) / 1000000) AS BIGINT) AS seconds_between
FROM ordered WHERE ingested_at <= previous_at + INTERVAL 24 HOUR
