-- Year entries the clean drops, by reason and raw value.
WITH leaves AS (
  SELECT d.country_code, d.country_name, i.indicator_code, i.indicator_name, e.year, e.value
  FROM country_indicators d, unnest(d.indicators) AS t(i), unnest(i.years) AS u(e)
),
r AS (
  SELECT CASE WHEN country_code IS NULL THEN 'missing_country_code'
              WHEN indicator_code IS NULL THEN 'missing_indicator_code'
              WHEN year IS NULL THEN 'missing_year'
              WHEN value IS NULL OR value = '' THEN 'missing_value'
              WHEN NOT regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR isinf(try_cast(value AS DOUBLE)) THEN 'unparseable_value' END AS reason,
         value
  FROM leaves
)
SELECT reason, CASE WHEN reason = 'unparseable_value' THEN value END AS raw_value, count(*) AS n_leaves
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
