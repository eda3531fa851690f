SELECT *, {{fraction total_due total_disbursed}} AS pct_due
FROM (
    SELECT filter_id, count(loan_number) AS total_loans, count(DISTINCT project_id) AS count_projects,
        sum(original_principal_amount) AS total_commitment, sum(disbursed_amount) AS total_disbursed,
        sum(borrowers_obligation) AS total_due
    FROM report_filters
    LEFT JOIN {{passing_loans}} USING (filter_id)
    LEFT JOIN loan_money USING (end_of_period, loan_number)
    GROUP BY filter_id
)
