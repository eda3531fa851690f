SELECT year_approval, count(*) FILTER (days IS NULL) AS n_unsigned, count(*) FILTER (days < 0) AS n_negative,
    count(*) FILTER (days >= 0) AS n_signed,
    (list(days ORDER BY days) FILTER (days >= 0))[(n_signed + 1) // 2] AS median_days,
    (list(days ORDER BY days) FILTER (days >= 0))[(9 * n_signed + 9) // 10] AS p90_days,
    max(days) FILTER (days >= 0) AS max_days
FROM (
    SELECT CAST(year(board_approval_date) AS INTEGER) AS year_approval,
        CAST(agreement_signing_date - board_approval_date AS INTEGER) AS days
    FROM {{latest loan_dates}}
)
GROUP BY year_approval
