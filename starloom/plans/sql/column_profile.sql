-- Rows, nulls, missing-value tokens and distinct other values of every flat raw column.
WITH cells AS (
  SELECT 'bank_contacts' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_contacts) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'school_loans', column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM school_loans) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
marked AS (
  SELECT *, coalesce(value IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), FALSE) AS token
  FROM cells
)
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (value IS NULL) AS nulls, count(*) FILTER (token) AS tokens,
       count(DISTINCT value) FILTER (NOT token) AS distinct_values
FROM marked
GROUP BY 1, 2
