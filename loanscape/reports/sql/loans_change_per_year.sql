WITH years AS {{loans_per_year}}
SELECT *, {{fraction abs_change previous_year}} AS pct_change
FROM (
    SELECT years.*, earlier.total_loans AS previous_year, years.total_loans - earlier.total_loans AS abs_change
    FROM years ASOF LEFT JOIN years earlier ON years.year_approval > earlier.year_approval
)
ORDER BY year_approval
