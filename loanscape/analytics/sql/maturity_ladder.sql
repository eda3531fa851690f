SELECT lower(currency_of_commitment) AS currency, CAST(year(last_repayment_date) AS INTEGER) AS maturity_year,
    count(*) AS n_loans, sum(borrowers_obligation) AS total_due,
    coalesce(sum(borrowers_obligation) FILTER (last_repayment_date < end_of_period), 0) AS overdue,
    sum(CAST(borrowers_obligation AS DOUBLE) * nullif(interest_rate, 0))
        / sum(borrowers_obligation) FILTER (interest_rate <> 0) AS weighted_rate
FROM {{latest loans}} NATURAL JOIN loan_money NATURAL JOIN loan_dates
WHERE borrowers_obligation > 0
GROUP BY ALL
