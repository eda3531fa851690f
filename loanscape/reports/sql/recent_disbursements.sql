SELECT loan_number, country_code, loan_status, loan_type, disbursed_amount, last_disbursement_date
FROM {{latest_records}}
WHERE last_disbursement_date BETWEEN end_of_period - to_months(1) AND end_of_period
ORDER BY last_disbursement_date DESC, loan_number DESC
