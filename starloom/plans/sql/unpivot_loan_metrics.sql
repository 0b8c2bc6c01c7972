-- One row per sheet row and measure column (quarter metrics other than the
-- disbursement counts, and notes), cells unchanged.
SELECT ope_id, school, state, zip_code, school_type, metric_quarter, value
FROM school_loans
UNPIVOT INCLUDE NULLS (value FOR metric_quarter IN (recipients_q1, loans_originated_q1, loan_amount_usd_q1, disbursement_amount_usd_q1, recipients_q2, loans_originated_q2, loan_amount_usd_q2, disbursement_amount_usd_q2, recipients_q3, loans_originated_q3, loan_amount_usd_q3, disbursement_amount_usd_q3, recipients_q4, loans_originated_q4, loan_amount_usd_q4, disbursement_amount_usd_q4, notes))
