-- Missing years inside each series, valued on the straight line between neighbours.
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
),
m AS (SELECT country_code, indicator_code, year, avg(value) AS value, count(*) AS n_values FROM flat GROUP BY 1, 2, 3),
w AS (
  SELECT country_code, indicator_code, year, value,
         lead(year) OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS ny,
         lead(value) OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS nv
  FROM m
)
SELECT country_code, indicator_code, CAST(g.y AS INTEGER) AS year,
       value + (nv - value) * (CAST(g.y - year AS DOUBLE) / CAST(ny - year AS DOUBLE)) AS value
FROM w, LATERAL (SELECT unnest(range(year + 1, ny)) AS y) g
WHERE ny - year > 1
