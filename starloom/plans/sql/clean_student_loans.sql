-- One row per school and quarter having a number, each metric summed.
WITH cells AS (
  SELECT ope_id, school AS school_name, state AS state_code, zip_code, school_type,
         regexp_extract(metric_quarter, '^(.*)_q([0-9]+)$', 1) AS metric,
         CAST(regexp_extract(metric_quarter, '^(.*)_q([0-9]+)$', 2) AS INTEGER) AS quarter_n,
         CASE WHEN value IS NULL OR value IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL
              WHEN regexp_full_match(regexp_replace(value, '[$,]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(value, '[$,]', '', 'g') AS DECIMAL(38,10)) END AS amount
  FROM (UNPIVOT (SELECT * EXCLUDE (notes, disbursements_q1, disbursements_q2, disbursements_q3, disbursements_q4) FROM school_loans)
        ON COLUMNS(* EXCLUDE (ope_id, school, state, zip_code, school_type))
        INTO NAME metric_quarter VALUE value)
),
clean AS (
  SELECT ope_id, school_name, state_code, zip_code, school_type, quarter_n, '2009-2010' AS academic_year,
         CAST(round(sum(amount) FILTER (WHERE metric = 'recipients'), 0) AS BIGINT) AS recipients_n,
         CAST(round(sum(amount) FILTER (WHERE metric = 'loans_originated'), 0) AS BIGINT) AS loans_originated_n,
         CAST(round(sum(amount) FILTER (WHERE metric = 'loan_amount_usd'), 2) AS DECIMAL(18,2)) AS loan_amount_usd,
         CAST(round(sum(amount) FILTER (WHERE metric = 'disbursement_amount_usd'), 2) AS DECIMAL(18,2)) AS disbursement_amount_usd
  FROM cells
  WHERE amount IS NOT NULL AND ope_id IS NOT NULL AND school_name IS NOT NULL AND state_code IS NOT NULL
    AND zip_code IS NOT NULL AND school_type IS NOT NULL
  GROUP BY ope_id, school_name, state_code, zip_code, school_type, quarter_n
)
SELECT * FROM clean
