SELECT 'loans' AS table_name, end_of_period, count(*) AS n_rows FROM loans GROUP BY end_of_period
UNION ALL SELECT 'loan_money', end_of_period, count(*) FROM loan_money GROUP BY end_of_period
UNION ALL SELECT 'loan_dates', end_of_period, count(*) FROM loan_dates GROUP BY end_of_period
UNION ALL SELECT 'loan_thirdparty', end_of_period, count(*) FROM loan_thirdparty GROUP BY end_of_period
UNION ALL SELECT 'projects', NULL, count(*) FROM projects HAVING count(*) > 0
UNION ALL SELECT 'countries', NULL, count(*) FROM countries HAVING count(*) > 0
