-- Conversion per number of calls, with the cumulative share of contacts.
WITH current AS (
  SELECT * FROM bank_contacts
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY landed_at DESC) = 1
),
g AS (
  SELECT CASE WHEN campaign IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL WHEN regexp_full_match(campaign, '[+-]?[0-9]+') THEN try_cast(campaign AS INTEGER) END AS campaign,
         count(*) AS contacts,
         count(*) FILTER (WHERE y = 'yes') AS subscribed,
         CASE WHEN count(*) FILTER (WHERE y IN ('yes','no')) > 0
              THEN count(*) FILTER (WHERE y = 'yes') / count(*) FILTER (WHERE y IN ('yes','no')) END AS conversion_rate
  FROM current GROUP BY 1
)
SELECT campaign, contacts, subscribed, conversion_rate,
       CASE WHEN campaign IS NOT NULL THEN
         CAST(sum(contacts) OVER (ORDER BY campaign ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / (SELECT sum(contacts) FROM g WHERE campaign IS NOT NULL) END AS cumulative_share
FROM g
