WITH owing AS (
    SELECT end_of_period, loan_number, country_code, borrowers_obligation AS due
    FROM loans NATURAL JOIN loan_money WHERE borrowers_obligation > 0
),
periods AS (SELECT end_of_period, count(*) AS n_loans, sum(due) AS total_due FROM owing GROUP BY ALL),
per_country AS (SELECT end_of_period, sum(due) AS due FROM owing GROUP BY end_of_period, country_code),
spreads AS (
    SELECT end_of_period, sum(abs(a.due - b.due)) AS spread
    FROM owing a JOIN owing b USING (end_of_period) GROUP BY ALL
),
largest_first AS (
    SELECT end_of_period, row_number() OVER by_size AS n, sum(due) OVER by_size AS reached
    FROM owing WINDOW by_size AS (PARTITION BY end_of_period ORDER BY due DESC, loan_number)
)
SELECT p.*,
    (SELECT sum(pow(c.due / total_due, 2)) FROM per_country c WHERE c.end_of_period = p.end_of_period) AS country_hhi,
    spread / (2 * n_loans * total_due) AS loan_gini,
    (SELECT min(n) FROM largest_first f WHERE f.end_of_period = p.end_of_period AND 10 * reached >= 8 * total_due)
        AS loans_for_80pct
FROM periods p JOIN spreads USING (end_of_period)
