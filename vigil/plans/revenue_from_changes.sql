-- Revenue per membership status from the records known at the end of each month.
-- DuckDB; every table is a view under its own name.
WITH months AS (
  SELECT strftime(ingested_at, '%Y-%m') AS month FROM txn_records UNION SELECT strftime(updated_at, '%Y-%m') FROM member_records
), txn AS (
  SELECT month, txn_id, customer_id, order_amount, row_number() OVER (PARTITION BY month, txn_id ORDER BY ingested_at DESC, source_file DESC NULLS LAST, order_amount DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
  FROM months JOIN txn_records ON strftime(ingested_at, '%Y-%m') <= month WHERE txn_id IS NOT NULL
), members AS (
  SELECT month, customer_id, membership_status, row_number() OVER (PARTITION BY month, customer_id ORDER BY updated_at DESC, membership_status DESC NULLS LAST) AS rn
  FROM months JOIN member_records ON strftime(updated_at, '%Y-%m') <= month WHERE customer_id IS NOT NULL
)
SELECT month, membership_status, count(*) AS transactions, CAST(sum(CAST(trim(order_amount) AS DECIMAL(38, 10))) AS DECIMAL(38, 2)) AS amount
FROM (SELECT * FROM txn WHERE rn = 1 AND regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trim(order_amount) AS DECIMAL(38, 10)) > 0) t
JOIN (SELECT * FROM members WHERE rn = 1) m USING (month, customer_id)
GROUP BY ALL
