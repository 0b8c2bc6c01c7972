-- Every surviving leaf, duplicates kept.
WITH leaves AS (
  SELECT d.country_code, d.country_name, i.indicator_code, i.indicator_name, e.year, e.value
  FROM country_indicators d, unnest(d.indicators) AS t(i), unnest(i.years) AS u(e)
),
parsed AS (
  SELECT country_code, country_name, indicator_code, indicator_name, year,
         CASE WHEN regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(try_cast(value AS DOUBLE)) THEN CAST(value AS DOUBLE) END AS value
  FROM leaves
),
flat AS (
  SELECT country_code, country_name, indicator_code, indicator_name,
         CAST(trunc(CAST(year AS DOUBLE)) AS INTEGER) AS year, value
  FROM parsed
  WHERE year IS NOT NULL AND value IS NOT NULL AND country_code IS NOT NULL AND indicator_code IS NOT NULL
)
SELECT rpad(country_code, 3, ' ') AS country_code, indicator_code, year, value FROM flat
