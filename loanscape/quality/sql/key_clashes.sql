SELECT * FROM (
    SELECT *, {{holds_key loans}} AS in_loans, {{holds_key loan_money}} AS in_money,
        {{holds_key loan_dates}} AS in_dates, {{holds_key loan_thirdparty}} AS in_thirdparty
    FROM (
        SELECT end_of_period, loan_number, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
        FROM (SELECT *, count(*) AS copies FROM import_data GROUP BY ALL)
        WHERE end_of_period IS NOT NULL AND loan_number IS NOT NULL
        GROUP BY ALL
    ) staged
)
WHERE n_rows > 1 OR in_loans OR in_money OR in_dates OR in_thirdparty
