-- Count and share of the rows of $1 per value of $2, ignoring case.
SELECT $2, count_loans, {{fraction count_loans all_loans}} AS pct_of_total
FROM (
    SELECT min($2) AS $2, count(*) AS count_loans, (SELECT count(*) FROM $1) AS all_loans
    FROM $1 GROUP BY lower($1.$2)
)
ORDER BY count_loans DESC, $2 NULLS FIRST
