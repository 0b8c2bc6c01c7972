-- Conversion of current contacts by age band.
WITH current AS (
  SELECT * FROM bank_contacts
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY landed_at DESC) = 1
),
aged AS (
  SELECT *, CASE WHEN age IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN try_cast(age AS INTEGER) END AS a
  FROM current
)
SELECT CASE WHEN a BETWEEN 18 AND 24 THEN '18-24' WHEN a BETWEEN 25 AND 34 THEN '25-34'
            WHEN a BETWEEN 35 AND 44 THEN '35-44' WHEN a BETWEEN 45 AND 54 THEN '45-54'
            WHEN a BETWEEN 55 AND 64 THEN '55-64' WHEN a >= 65 THEN '65+' END AS age_band,
       count(*) AS contacts,
       count(*) FILTER (WHERE y = 'yes') AS subscribed,
       CASE WHEN count(*) FILTER (WHERE y IN ('yes','no')) > 0
            THEN count(*) FILTER (WHERE y = 'yes') / count(*) FILTER (WHERE y IN ('yes','no')) END AS conversion_rate
FROM aged GROUP BY 1
