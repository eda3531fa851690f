WITH balances AS (
    SELECT end_of_period, t.loan_number IS NOT NULL AND c.country_code IS NOT NULL AS in_breakdown,
        unnest(['disbursed', 'due', 'repaid']) AS measure,
        unnest([disbursed_amount, borrowers_obligation, repaid_to_bank + repaid_third_party]) AS amount
    FROM loan_money
    LEFT JOIN loan_thirdparty t USING (end_of_period, loan_number)
    LEFT JOIN loans USING (end_of_period, loan_number)
    LEFT JOIN countries c USING (country_code)
)
SELECT end_of_period, measure, coalesce(sum(amount), 0) AS headline,
    coalesce(sum(amount) FILTER (in_breakdown), 0) AS breakdown,
    headline - breakdown AS difference, headline = breakdown AS agrees
FROM (SELECT DISTINCT end_of_period, unnest(['disbursed', 'due', 'repaid']) AS measure FROM loans)
LEFT JOIN balances USING (end_of_period, measure)
GROUP BY end_of_period, measure
