-- Conversion of current contacts (latest landing per id) by calendar month of the call.
WITH current AS (
  SELECT * FROM bank_contacts
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY landed_at DESC) = 1
)
SELECT CAST(month(contacted_at) AS INTEGER) AS contact_month, count(*) AS contacts,
       count(*) FILTER (WHERE y = 'yes') AS subscribed,
       CASE WHEN count(*) FILTER (WHERE y IN ('yes','no')) > 0
            THEN count(*) FILTER (WHERE y = 'yes') / count(*) FILTER (WHERE y IN ('yes','no')) END AS conversion_rate
FROM current GROUP BY 1
