-- Character count of every member name, 0 for NULL or empty.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT customer_id, customer_name, CAST(coalesce(length(customer_name), 0) AS INTEGER) AS name_length FROM member_records
