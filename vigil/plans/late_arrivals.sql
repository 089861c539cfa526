-- Rows and late rows (over 30 days) per business month.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
WITH d AS (SELECT CASE WHEN regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) END AS day,
                  CAST(ingested_at AS DATE) AS landed FROM txn_records)
SELECT strftime(day, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_diff('day', day, landed) > 30) AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', day, landed)) AS INTEGER) AS max_delay_days
FROM d WHERE day IS NOT NULL GROUP BY 1
