WITH years AS {{loans_per_year}}
SELECT *, (
    SELECT CAST(sum(total_loans) AS BIGINT) FROM years so_far WHERE so_far.year_approval <= years.year_approval
) AS running_total
FROM years
ORDER BY year_approval
