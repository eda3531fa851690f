SELECT filter_id, loan_status, count_loans, {{fraction count_loans n_passing}} AS pct_of_total
FROM (
    SELECT filter_id, lower(loan_status) AS loan_status, count(*) AS count_loans,
        sum(count(*)) OVER (PARTITION BY filter_id) AS n_passing
    FROM {{passing_loans}} GROUP BY 1, 2
)
