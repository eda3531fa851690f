WITH marked AS (
    SELECT 'loan_money' AS table_name, country_code IS NOT NULL AS used
    FROM loan_money LEFT JOIN loans USING (end_of_period, loan_number)
    UNION ALL
    SELECT 'loan_dates', country_code IS NOT NULL
    FROM loan_dates LEFT JOIN loans USING (end_of_period, loan_number)
    UNION ALL
    SELECT 'loan_thirdparty', country_code IS NOT NULL
    FROM loan_thirdparty LEFT JOIN loans USING (end_of_period, loan_number)
    UNION ALL
    SELECT 'projects', project_id IN (SELECT project_id FROM loans) FROM projects
    UNION ALL
    SELECT 'countries', EXISTS (FROM loans l WHERE c.country_code IN (l.country_code, l.guarantor_country_code))
    FROM countries c
)
SELECT table_name, count(used) AS rows_before,
    count(*) FILTER (NOT used) AS rows_deleted, count(*) FILTER (used) AS rows_kept
FROM (SELECT unnest(['loan_money', 'loan_dates', 'loan_thirdparty', 'projects', 'countries']) AS table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
