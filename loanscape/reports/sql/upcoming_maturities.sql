SELECT loan_number, country_code, loan_status, loan_type,
    due_to_bank + due_third_party AS total_due, last_repayment_date
FROM {{latest_records}}
WHERE last_repayment_date BETWEEN end_of_period AND end_of_period + to_months(3)
ORDER BY last_repayment_date, loan_number
