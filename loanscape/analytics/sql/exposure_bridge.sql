WITH periods AS (
    SELECT end_of_period, if(end_of_period = max(end_of_period) OVER (), 1, -1) AS side
    FROM loans GROUP BY end_of_period ORDER BY end_of_period DESC LIMIT 2
),
moves AS (
    SELECT country_code, count(*) = 2 AS stayed,
        sum(borrowers_obligation) FILTER (side = -1) AS opening,
        sum(borrowers_obligation) FILTER (side = 1) AS closing,
        if(count(disbursed_amount) = 2, sum(side * disbursed_amount), 0) AS paid_out,
        if(count(repaid_to_bank) = 2, sum(side * repaid_to_bank), 0)
            + if(count(repaid_third_party) = 2, sum(side * repaid_third_party), 0) AS paid_back,
        if(count(exchange_adjustment) = 2, sum(side * exchange_adjustment), 0) AS adjusted
    FROM periods NATURAL JOIN loans
    LEFT JOIN loan_money USING (end_of_period, loan_number)
    LEFT JOIN loan_thirdparty USING (end_of_period, loan_number)
    GROUP BY country_code, loan_number
),
causes AS (
    SELECT country_code,
        coalesce(sum(opening), 0) AS opening_due,
        coalesce(sum(closing) FILTER (NOT stayed), 0) AS entered,
        coalesce(sum(-opening) FILTER (NOT stayed), 0) AS departed,
        sum(paid_out) AS disbursed,
        -sum(paid_back) AS repaid,
        sum(adjusted) AS revalued,
        coalesce(sum(closing), 0) AS closing_due
    FROM moves GROUP BY country_code
)
SELECT * EXCLUDE (closing_due),
    closing_due - (opening_due + entered + departed + disbursed + repaid + revalued) AS other, closing_due
FROM causes
