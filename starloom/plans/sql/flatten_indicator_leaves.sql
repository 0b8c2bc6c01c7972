-- One row per year entry of every series of every document.
WITH leaves AS (
  SELECT d.country_code, d.country_name, i.indicator_code, i.indicator_name, e.year, e.value
  FROM country_indicators d, unnest(d.indicators) AS t(i), unnest(i.years) AS u(e)
)
SELECT * FROM leaves
