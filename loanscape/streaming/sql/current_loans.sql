SELECT loan_number, row_id, end_of_period, country_code, project_id, loan_status, disbursed_amount, borrowers_obligation
FROM {{usable_api_rows}}
QUALIFY row_number() OVER (PARTITION BY loan_number ORDER BY end_of_period DESC, row_id DESC) = 1
