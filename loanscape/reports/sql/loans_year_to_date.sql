WITH years AS {{loans_per_year}}
SELECT (SELECT count(*) FROM {{latest loans}}) AS total_loans, newest_year,
    coalesce((SELECT years.total_loans FROM years WHERE year_approval = newest_year), 0) AS loans_ytd,
    coalesce((SELECT years.total_loans FROM years WHERE year_approval = newest_year - 1), 0) AS loans_pytd
FROM (SELECT CAST(year(max(board_approval_date)) AS INTEGER) AS newest_year FROM loan_dates)
