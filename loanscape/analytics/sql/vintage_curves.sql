WITH aged AS (
    SELECT *, year(end_of_period) - year(board_approval_date) AS years,
        if(board_approval_date + to_years(CAST(years AS INTEGER)) > end_of_period, years - 1, years) AS age
    FROM loans NATURAL JOIN loan_money NATURAL JOIN loan_dates
    WHERE original_principal_amount > 0
),
sums AS (
    SELECT CAST(year(board_approval_date) AS INTEGER) AS year_approval, CAST(age AS INTEGER) AS age_years,
        count(*) AS n_loans, sum(original_principal_amount) AS total_commitment,
        sum(disbursed_amount) AS drawn, sum(cancelled_amount) AS cancelled
    FROM (FROM aged QUALIFY end_of_period = max(end_of_period) OVER (PARTITION BY loan_number, age))
    GROUP BY ALL
)
SELECT * EXCLUDE (drawn, cancelled),
    {{fraction drawn total_commitment}} AS disbursed_share,
    {{fraction cancelled total_commitment}} AS cancelled_share
FROM sums
