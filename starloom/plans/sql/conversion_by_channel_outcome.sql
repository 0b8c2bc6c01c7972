-- Conversion of current contacts by channel and previous outcome.
WITH current AS (
  SELECT * FROM bank_contacts
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY landed_at DESC) = 1
)
SELECT CASE WHEN contact IS NULL OR contact IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') OR contact = 'unknown' THEN 'unknown_group' ELSE contact END AS contact,
       CASE WHEN poutcome IS NULL OR poutcome IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') OR poutcome = 'unknown' THEN 'unknown_group' ELSE poutcome END AS poutcome,
       count(*) AS contacts,
       count(*) FILTER (WHERE y = 'yes') AS subscribed,
       CASE WHEN count(*) FILTER (WHERE y IN ('yes','no')) > 0
            THEN count(*) FILTER (WHERE y = 'yes') / count(*) FILTER (WHERE y IN ('yes','no')) END AS conversion_rate
FROM current GROUP BY 1, 2
