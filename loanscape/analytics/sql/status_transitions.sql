SELECT * EXCLUDE (leaving), {{fraction n_moves leaving}} AS share
FROM (
    SELECT from_status, to_status, count(*) AS n_moves, count(DISTINCT loan_number) AS n_loans,
        sum(count(*)) OVER (PARTITION BY from_status) AS leaving
    FROM (
        SELECT loan_number, lower(earlier.loan_status) AS from_status, lower(loans.loan_status) AS to_status
        FROM loans ASOF JOIN (SELECT * REPLACE (end_of_period + 1 AS end_of_period) FROM loans) earlier
            USING (loan_number, end_of_period)
    )
    GROUP BY from_status, to_status
)
