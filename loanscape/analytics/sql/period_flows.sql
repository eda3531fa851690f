SELECT end_of_period, country_code, count(*) AS n_loans, count(*) FILTER (disbursed_flow > 0) AS n_disbursing,
    coalesce(sum(COLUMNS('_flow$')), 0)
FROM (
    SELECT end_of_period, country_code,
        disbursed_amount - lag(disbursed_amount) OVER in_time AS disbursed_flow,
        repaid_to_bank - lag(repaid_to_bank) OVER in_time AS repaid_flow,
        cancelled_amount - lag(cancelled_amount) OVER in_time AS cancelled_flow
    FROM loans NATURAL JOIN loan_money
    WINDOW in_time AS (PARTITION BY loan_number ORDER BY end_of_period)
    QUALIFY row_number() OVER in_time > 1
)
GROUP BY end_of_period, country_code
