-- Members whose customer_id has no members violation (NULL-safe).
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
WITH mb_dl AS (
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Customer ID is missing' AS details, 'members' AS source_name,
       'customer_id' AS field_name, customer_id AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE customer_id IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Uniqueness' AS check_type, 'Customer ID occurs in more than one row' AS details, 'members' AS source_name,
       'customer_id' AS field_name, customer_id AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE customer_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM member_records WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Customer Name is missing' AS details, 'members' AS source_name,
       'customer_name' AS field_name, customer_name AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE customer_name IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Customer Name has characters other than ASCII letters and spaces' AS details, 'members' AS source_name,
       'customer_name' AS field_name, customer_name AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE customer_name IS NOT NULL AND NOT regexp_full_match(customer_name, '[A-Za-z ]+')
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Hire Date is missing' AS details, 'members' AS source_name,
       'join_date' AS field_name, join_date AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE join_date IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Hire Date is not a valid date on or before the as-of date' AS details, 'members' AS source_name,
       'join_date' AS field_name, join_date AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE join_date IS NOT NULL AND (NOT regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(join_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(join_date, '%d/%m/%Y') AS DATE) > DATE '2024-12-31')
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Transaction Date is missing' AS details, 'members' AS source_name,
       'last_purchase_date' AS field_name, last_purchase_date AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE last_purchase_date IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Timeliness' AS check_type, 'Transaction Date is not a valid date within one year of the as-of date' AS details, 'members' AS source_name,
       'last_purchase_date' AS field_name, last_purchase_date AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE last_purchase_date IS NOT NULL AND (NOT regexp_full_match(last_purchase_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR CAST(try_strptime(last_purchase_date, '%d/%m/%Y') AS DATE) IS NULL OR CAST(try_strptime(last_purchase_date, '%d/%m/%Y') AS DATE) < DATE '2023-12-31')
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Country Code is missing' AS details, 'members' AS source_name,
       'country_code' AS field_name, country_code AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE country_code IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Country Code is not in the list of valid countries' AS details, 'members' AS source_name,
       'country_code' AS field_name, country_code AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM valid_countries WHERE code IS NOT NULL)
UNION ALL
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Age is missing' AS details, 'members' AS source_name,
       'age' AS field_name, age AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE age IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Age is not a number from 0 to 120' AS details, 'members' AS source_name,
       'age' AS field_name, age AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE age IS NOT NULL AND (NOT regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(age) AS DECIMAL(38, 18)) < 0 OR TRY_CAST(trim(age) AS DECIMAL(38, 18)) > 120)
),
clean_members AS (
  SELECT * FROM member_records m WHERE NOT EXISTS (
    SELECT 1 FROM mb_dl WHERE mb_dl.record_identifier_value IS NOT DISTINCT FROM m.customer_id))
SELECT * FROM clean_members
