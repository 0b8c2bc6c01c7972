-- Record counts of the three raw sources.
SELECT 'bank_contacts' AS source, count(*) AS records FROM bank_contacts
UNION ALL SELECT 'school_loans', count(*) FROM school_loans
UNION ALL SELECT 'country_indicators', count(*) FROM country_indicators
