WITH keys AS (
    SELECT 'loans' AS table_name, end_of_period FROM loans
    UNION ALL SELECT 'loan_money', end_of_period FROM loan_money
    UNION ALL SELECT 'loan_dates', end_of_period FROM loan_dates
    UNION ALL SELECT 'loan_thirdparty', end_of_period FROM loan_thirdparty
),
withdrawn AS (SELECT max(end_of_period) FROM loans)
SELECT table_name, end_of_period,
    count(*) AS rows_before,
    count(*) FILTER (end_of_period = (FROM withdrawn)) AS rows_removed,
    count(*) FILTER (end_of_period IS DISTINCT FROM (FROM withdrawn)) AS rows_after,
    (SELECT max(end_of_period) FROM loans WHERE end_of_period < (FROM withdrawn)) AS latest_eop
FROM keys GROUP BY table_name, end_of_period
