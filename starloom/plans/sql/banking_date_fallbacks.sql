-- Raw day and month pairs that form no 1900 date, with the reason.
WITH r AS (
  SELECT day, month,
    CASE WHEN day IS NULL OR day IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'missing_day'
         WHEN lower(month) NOT IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec') THEN 'bad_month'
         WHEN try_strptime(CASE WHEN regexp_full_match(day, '[0-9]{1,2}') THEN day END || '-' || month || '-1900', '%d-%b-%Y') IS NULL
           THEN 'invalid_date' END AS reason
  FROM bank_contacts
)
SELECT day, month, reason, count(*) AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2, 3
