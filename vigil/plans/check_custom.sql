-- Dead-letter rows of the custom check: last purchase before joining.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'last purchase is before the member joined' AS details, 'members' AS source_name,
       'last_purchase_date' AS field_name, last_purchase_date AS field_value, 'customer_id' AS record_identifier_name,
       customer_id AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE regexp_full_match(last_purchase_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND CAST(try_strptime(last_purchase_date, '%d/%m/%Y') AS DATE) < CAST(try_strptime(join_date, '%d/%m/%Y') AS DATE)
