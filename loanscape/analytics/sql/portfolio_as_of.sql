SELECT loan_number, end_of_period, CAST(DATE '2023-10-31' - end_of_period AS INTEGER) AS age_days,
    country_code, loan_status, disbursed_amount, borrowers_obligation
FROM loans NATURAL JOIN loan_money
WHERE end_of_period <= DATE '2023-10-31'
QUALIFY end_of_period = max(end_of_period) OVER (PARTITION BY loan_number)
