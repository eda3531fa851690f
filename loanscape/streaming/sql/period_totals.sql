SELECT end_of_period, country_code, count(*) AS total_loans, sum(original_principal_amount) AS total_commitment,
    sum(disbursed_amount) AS total_disbursed, sum(borrowers_obligation) AS total_due
FROM (FROM {{usable_api_rows}} QUALIFY row_id = min(row_id) OVER (PARTITION BY end_of_period, loan_number))
GROUP BY ALL
