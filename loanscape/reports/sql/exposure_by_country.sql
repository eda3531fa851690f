SELECT * EXCLUDE (divisor), {{fraction total_due divisor}} AS pct_due
FROM (
    SELECT country, country_code, CAST(sum(COLUMNS('^total_')) AS DECIMAL(22, 2)),
        coalesce(nullif(sum(total_disbursed), 0), 1) AS divisor
    FROM {{loan_exposure}} GROUP BY country, country_code
)
ORDER BY total_disbursed DESC, country NULLS FIRST, country_code
