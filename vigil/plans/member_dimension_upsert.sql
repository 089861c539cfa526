-- Latest version of each member by customer_id text.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT customer_id, customer_name, membership_status, join_date, last_purchase_date, country_code, website_url, age, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, membership_status DESC NULLS LAST, customer_name DESC NULLS LAST, CAST(customer_id AS VARCHAR) DESC NULLS LAST, CAST(join_date AS VARCHAR) DESC NULLS LAST, CAST(last_purchase_date AS VARCHAR) DESC NULLS LAST, CAST(country_code AS VARCHAR) DESC NULLS LAST, CAST(website_url AS VARCHAR) DESC NULLS LAST, CAST(age AS VARCHAR) DESC NULLS LAST) AS rn
  FROM member_records WHERE customer_id IS NOT NULL) WHERE rn = 1
