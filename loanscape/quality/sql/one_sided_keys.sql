-- The loan keys that only one of loans and the satellite $1 has.
SELECT '$1' AS table_name, end_of_period, loan_number, 'missing_satellite' AS problem
FROM loans ANTI JOIN $1 USING (end_of_period, loan_number)
UNION ALL
SELECT '$1', end_of_period, loan_number, 'missing_loan'
FROM $1 ANTI JOIN loans USING (end_of_period, loan_number)
