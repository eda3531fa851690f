SELECT now.loan_number, now.country_code, now.loan_status, now.disbursed_amount, now.undisbursed_amount,
    min(past.end_of_period) AS unchanged_since
FROM (FROM {{latest loans}} NATURAL JOIN loan_money WHERE undisbursed_amount > 0) now
JOIN loan_money past
    ON past.loan_number = now.loan_number AND past.end_of_period <= now.end_of_period - to_months(12)
WHERE NOT EXISTS (
    FROM loan_money since
    WHERE since.loan_number = now.loan_number
        AND since.end_of_period BETWEEN past.end_of_period AND now.end_of_period
        AND since.disbursed_amount <> now.disbursed_amount)
GROUP BY ALL
