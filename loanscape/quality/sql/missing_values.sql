SELECT column_name, end_of_period, loan_number, count(*) AS n_rows
FROM (
    SELECT end_of_period, loan_number, unnest([
        if(end_of_period IS NULL, 'end_of_period', NULL),
        if(loan_number IS NULL, 'loan_number', NULL),
        if(country_code IS NULL, 'country_code', NULL),
        if(project_id IS NULL, 'project_id', NULL),
        if(disbursed_amount IS NULL, 'disbursed_amount', NULL),
        if(board_approval_date IS NULL, 'board_approval_date', NULL)
    ]) AS column_name
    FROM import_data
)
WHERE column_name IS NOT NULL
GROUP BY ALL
