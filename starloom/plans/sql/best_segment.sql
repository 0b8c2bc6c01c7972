-- The (job, marital) segment with the highest conversion rate.
WITH clean AS (
  SELECT
    contact_id,
    CASE WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN try_cast(age AS INTEGER) END AS age,
    CASE WHEN job IS NULL OR job IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') OR job = 'unknown' THEN 'unknown_group' ELSE job END AS job,
    CASE WHEN marital IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE marital END AS marital,
    CASE WHEN education IS NULL OR education IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') OR education = 'unknown' THEN 'unknown_group' ELSE education END AS education,
    CASE WHEN "default" IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "default" END AS "default",
    CASE WHEN regexp_full_match(balance, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(balance AS DECIMAL(18,2)) END AS balance,
    CASE WHEN contact IS NULL OR contact IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') OR contact = 'unknown' THEN 'unknown_group' ELSE contact END AS contact,
    CASE WHEN regexp_full_match(duration, '[+-]?[0-9]+') THEN try_cast(duration AS INTEGER) END AS duration,
    CASE WHEN regexp_full_match(campaign, '[+-]?[0-9]+') THEN try_cast(campaign AS INTEGER) END AS campaign,
    CASE WHEN regexp_full_match(pdays, '[+-]?[0-9]+') THEN try_cast(pdays AS INTEGER) END AS pdays,
    CASE WHEN regexp_full_match(previous, '[+-]?[0-9]+') THEN try_cast(previous AS INTEGER) END AS previous,
    CASE WHEN poutcome IS NULL OR poutcome IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') OR poutcome = 'unknown' THEN 'unknown_group' ELSE poutcome END AS poutcome,
    CASE WHEN y = 'yes' THEN TRUE WHEN y = 'no' THEN FALSE END AS subscribed,
    CASE WHEN emp_var_rate IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE emp_var_rate END AS emp_var_rate,
    contacted_at,
    landed_at,
    source_file,
    COALESCE(
      CAST(try_strptime(
        CASE WHEN regexp_full_match(day, '[0-9]{1,2}') THEN day END || '-' || month || '-1900', '%d-%b-%Y') AS DATE),
      DATE '2024-01-01') AS contact_date
  FROM bank_contacts
),
report AS (
  SELECT job, marital,
         CAST(count(*) AS INTEGER) AS total_contacts,
         CAST(count(*) FILTER (WHERE subscribed) AS INTEGER) AS total_subscribed,
         round(avg(CAST(subscribed AS INTEGER)), 10) AS conversion_rate
  FROM clean WHERE marital IS NOT NULL GROUP BY job, marital
)
SELECT * FROM report WHERE conversion_rate IS NOT NULL
ORDER BY conversion_rate DESC, job ASC, marital ASC
LIMIT 1
