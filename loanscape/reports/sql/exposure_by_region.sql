SELECT * EXCLUDE (divisor), {{fraction total_due divisor}} AS pct_due
FROM (
    SELECT min(region) AS region, CAST(sum(COLUMNS('^total_')) AS DECIMAL(22, 2)),
        coalesce(nullif(sum(total_disbursed), 0), 1) AS divisor
    FROM {{loan_exposure}} owed GROUP BY lower(owed.region)
)
ORDER BY total_disbursed DESC, region NULLS FIRST
