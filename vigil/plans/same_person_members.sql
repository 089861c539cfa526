-- Members of one country and age whose names share 65% of their three-character pieces.
-- DuckDB; every table is a view under its own name.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, membership_status DESC NULLS LAST, customer_name DESC NULLS LAST, join_date DESC NULLS LAST, last_purchase_date DESC NULLS LAST, country_code DESC NULLS LAST, website_url DESC NULLS LAST, age DESC NULLS LAST) AS rn
  FROM member_records WHERE customer_id IS NOT NULL
), words AS (
  SELECT customer_id, country_code, age, ' ' || unnest(regexp_extract_all(strip_accents(lower(customer_name)), '[\p{L}\p{Nd}]+')) || ' ' AS word
  FROM ranked WHERE rn = 1 AND country_code IS NOT NULL AND age IS NOT NULL
), pieces AS (
  SELECT DISTINCT customer_id, country_code, age, substring(word, i, 3) AS piece
  FROM (SELECT *, unnest(range(1, length(word) - 1)) AS i FROM words)
), sizes AS (
  SELECT customer_id, count(*) AS n FROM pieces GROUP BY ALL
), pairs AS (
  SELECT a.customer_id AS a, b.customer_id AS b, count(*) AS common
  FROM pieces a JOIN pieces b ON a.country_code = b.country_code AND a.age = b.age AND a.piece = b.piece AND a.customer_id <> b.customer_id
  GROUP BY ALL
)
SELECT a AS customer_id, count(*) AS matches, min(b) AS first_match
FROM pairs JOIN sizes x ON x.customer_id = a JOIN sizes y ON y.customer_id = b
WHERE 100 * common >= 65 * (x.n + y.n - common)
GROUP BY a
