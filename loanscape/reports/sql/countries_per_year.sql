SELECT CAST(year(board_approval_date) AS INTEGER) AS year_approval,
    count(DISTINCT country_code) AS distinct_countries
FROM {{latest loans}} NATURAL JOIN loan_dates
GROUP BY ALL
ORDER BY year_approval
