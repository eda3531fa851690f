SELECT CAST(year(board_approval_date) AS INTEGER) AS year_approval, count(*) AS total_loans
FROM {{latest loan_dates}} GROUP BY ALL
