-- Transactions whose customer number matches no member row.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'customer_id is not a known member' AS details, 'transactions' AS source_name,
       'customer_id' AS field_name, customer_id AS field_value, 'txn_id' AS record_identifier_name,
       CAST(txn_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM txn_records
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM member_records WHERE customer_id IS NOT NULL)
