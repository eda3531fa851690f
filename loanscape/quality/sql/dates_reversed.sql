-- Per loan, the snapshots in which date $1 comes after date $2.
SELECT loan_number, '$1' AS first_column, '$2' AS then_column, CAST(max($1 - $2) AS INTEGER) AS days_off,
    min(end_of_period) AS first_seen, max(end_of_period) AS last_seen, count(*) AS n_snapshots
FROM loan_dates WHERE $1 > $2 GROUP BY loan_number
