-- Quarter cells the loan clean throws away, with the reason.
WITH cells AS (
  SELECT ope_id, school, state, zip_code, school_type, column_name, raw_value
  FROM school_loans
  UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (recipients_q1, loans_originated_q1, loan_amount_usd_q1, disbursement_amount_usd_q1, recipients_q2, loans_originated_q2, loan_amount_usd_q2, disbursement_amount_usd_q2, recipients_q3, loans_originated_q3, loan_amount_usd_q3, disbursement_amount_usd_q3, recipients_q4, loans_originated_q4, loan_amount_usd_q4, disbursement_amount_usd_q4))
),
r AS (
  SELECT ope_id, column_name, raw_value,
    CASE WHEN NOT (raw_value IS NULL OR raw_value IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))
              AND NOT coalesce(regexp_full_match(regexp_replace(raw_value, '[$,]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), FALSE) THEN 'unparseable'
         WHEN NOT (raw_value IS NULL OR raw_value IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))
              AND regexp_full_match(regexp_replace(raw_value, '[$,]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND (ope_id IS NULL OR school IS NULL OR state IS NULL OR zip_code IS NULL OR school_type IS NULL)
           THEN 'missing_identifier' END AS reason
  FROM cells
)
SELECT ope_id, column_name, raw_value, reason, count(*) AS n_cells FROM r WHERE reason IS NOT NULL GROUP BY 1, 2, 3, 4
