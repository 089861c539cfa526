-- Allowed codes at the smallest edit distance, up to two, from codes that are not allowed.
-- DuckDB; every table is a view under its own name.
WITH allowed AS (
  SELECT DISTINCT 'product_code' AS field_name, code FROM valid_products WHERE code IS NOT NULL
  UNION ALL SELECT DISTINCT 'postal_code', postcode FROM valid_postcodes WHERE postcode IS NOT NULL
), found AS (
  SELECT 'product_code' AS field_name, product_code AS field_value, count(*) AS affected_rows FROM txn_records WHERE product_code IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'postal_code', postal_code, count(*) FROM txn_records WHERE postal_code IS NOT NULL GROUP BY ALL
), near AS (
  SELECT f.field_name, f.field_value, a.code AS suggestion, levenshtein(upper(f.field_value), upper(a.code)) AS distance, f.affected_rows
  FROM (SELECT * FROM found ANTI JOIN allowed ON found.field_name = allowed.field_name AND found.field_value = allowed.code) f
  JOIN allowed a ON a.field_name = f.field_name AND abs(length(a.code) - length(f.field_value)) <= 2
)
SELECT field_name, field_value, suggestion, distance, affected_rows FROM near
WHERE distance <= 2
QUALIFY distance = min(distance) OVER (PARTITION BY field_name, field_value)
