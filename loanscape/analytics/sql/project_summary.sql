SELECT project_id, project_name, count(*) AS n_loans, list_sort(list(DISTINCT country_code)) AS country_codes,
    min(board_approval_date) AS first_approval, max(board_approval_date) AS last_approval,
    sum(original_principal_amount) AS total_commitment, sum(disbursed_amount) AS total_disbursed,
    sum(borrowers_obligation) AS total_due, bool_and({{is_finished}}) AS finished
FROM {{latest loans}} NATURAL JOIN loan_money NATURAL JOIN loan_dates LEFT JOIN projects USING (project_id)
GROUP BY project_id, project_name
