-- Latest version of each employee by employee_id.
-- DuckDB; every table is a view under its own name. Run: as_of 2024-12-31, run_id 'r1'.
SELECT employee_id, full_name, ssn, salary, hire_date, age, zip_code, country_code, website_url, department, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC NULLS LAST, department DESC NULLS LAST, full_name DESC NULLS LAST, CAST(employee_id AS VARCHAR) DESC NULLS LAST, CAST(ssn AS VARCHAR) DESC NULLS LAST, CAST(salary AS VARCHAR) DESC NULLS LAST, CAST(hire_date AS VARCHAR) DESC NULLS LAST, CAST(age AS VARCHAR) DESC NULLS LAST, CAST(zip_code AS VARCHAR) DESC NULLS LAST, CAST(country_code AS VARCHAR) DESC NULLS LAST, CAST(website_url AS VARCHAR) DESC NULLS LAST) AS rn
  FROM staff_records WHERE employee_id IS NOT NULL) WHERE rn = 1
