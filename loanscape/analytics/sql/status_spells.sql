SELECT loan_number, CAST(row_number() OVER in_time AS INTEGER) AS spell_no, status AS loan_status,
    valid_from, last_seen, lead(valid_from) OVER in_time AS valid_to, n_snapshots
FROM (
    SELECT loan_number, status, min(end_of_period) AS valid_from, max(end_of_period) AS last_seen,
        count(*) AS n_snapshots
    FROM (
        SELECT loan_number, end_of_period, lower(loan_status) AS status,
            row_number() OVER (PARTITION BY loan_number ORDER BY end_of_period)
            - row_number() OVER (PARTITION BY loan_number, lower(loan_status) ORDER BY end_of_period) AS run
        FROM loans
    )
    GROUP BY loan_number, status, run
)
WINDOW in_time AS (PARTITION BY loan_number ORDER BY valid_from)
