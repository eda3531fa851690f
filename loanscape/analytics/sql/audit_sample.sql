SELECT loan_number, country_code, borrowers_obligation, running_due, count(*) AS n_hits
FROM (
    SELECT *, sum(borrowers_obligation) OVER (ORDER BY loan_number) AS running_due,
        sum(borrowers_obligation) OVER () AS total
    FROM {{latest loans}} NATURAL JOIN loan_money
    WHERE borrowers_obligation > 0
)
JOIN range(1, 201) points (k)
    ON (2 * k - 1) * total > 400 * (running_due - borrowers_obligation) AND (2 * k - 1) * total <= 400 * running_due
GROUP BY ALL
