SELECT loan_number, country_code, loan_status, loan_type, project_name, original_principal_amount,
    interest_rate, board_approval_date, first_repayment_date, agreement_signing_date, effective_date_most_recent
FROM {{latest_records}} NATURAL JOIN projects
WHERE board_approval_date BETWEEN end_of_period - to_months(3) AND end_of_period
ORDER BY board_approval_date DESC, loan_number DESC
