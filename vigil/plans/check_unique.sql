-- Dead-letter rows of one unique check on member_records.customer_id.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Uniqueness' AS check_type, 'customer_id occurs in more than one row' AS details, 'members' AS source_name,
       'customer_id' AS field_name, customer_id AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE customer_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM member_records WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
