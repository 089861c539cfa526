-- Dead-letter rows of the Website URL rules on member_records.website_url.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT 'r1' AS run_id, 'Completeness' AS check_type, 'Website URL is missing' AS details, 'members' AS source_name,
       'website_url' AS field_name, website_url AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE website_url IS NULL
UNION ALL
SELECT 'r1' AS run_id, 'Validity' AS check_type, 'Website URL is not an http, https or ftp address' AS details, 'members' AS source_name,
       'website_url' AS field_name, website_url AS field_value, 'customer_id' AS record_identifier_name,
       CAST(customer_id AS VARCHAR) AS record_identifier_value, TIMESTAMP '2025-01-01 00:00:00' AS run_time
FROM member_records
WHERE website_url IS NOT NULL AND NOT regexp_full_match(website_url, '(https?|ftp)://[^\s/$.?#][\s\S][^\s]*')
