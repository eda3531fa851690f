WITH stated AS (FROM {{usable_api_rows}} WHERE loan_status IS NOT NULL)
SELECT row_id, loan_number, lag(end_of_period) OVER arrival AS previous_period, end_of_period,
    lag(lower(loan_status)) OVER arrival AS old_status, lower(loan_status) AS new_status
FROM stated
WHERE NOT EXISTS (
    FROM stated earlier
    WHERE earlier.loan_number = stated.loan_number AND earlier.row_id < stated.row_id
        AND earlier.end_of_period >= stated.end_of_period)
WINDOW arrival AS (PARTITION BY loan_number ORDER BY row_id)
QUALIFY old_status <> new_status
