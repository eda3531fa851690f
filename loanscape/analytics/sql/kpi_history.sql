WITH figures AS (
    FROM (
        SELECT end_of_period, count(*) AS total_loans, count(DISTINCT project_id) AS count_projects
        FROM loans GROUP BY ALL
    ) LEFT JOIN (
        SELECT end_of_period, sum(original_principal_amount) AS total_commitment,
            sum(disbursed_amount) AS total_disbursed, sum(borrowers_obligation) AS total_due
        FROM loan_money GROUP BY ALL
    ) USING (end_of_period)
)
SELECT *, {{fraction total_due total_disbursed}} AS pct_due,
    total_due - lag(total_due) OVER (ORDER BY end_of_period) AS due_change,
    total_due - (
        SELECT earlier.total_due FROM figures earlier
        WHERE year(earlier.end_of_period) = year(figures.end_of_period) - 1
            AND month(earlier.end_of_period) = month(figures.end_of_period)
        ORDER BY earlier.end_of_period DESC LIMIT 1
    ) AS due_change_year
FROM figures
