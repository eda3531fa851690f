WITH instalments AS (
    SELECT *, count(*) OVER (PARTITION BY loan_number) AS n
    FROM (
        SELECT *, last_repayment_date - to_months(CAST(6 * step AS INTEGER)) AS due_on
        FROM (
            SELECT *, CAST(due_to_bank * 100 AS BIGINT) AS cents,
                unnest(range(2 * (year(last_repayment_date) - year(end_of_period) + 1))) AS step
            FROM {{latest loans}} NATURAL JOIN loan_money NATURAL JOIN loan_dates
            WHERE due_to_bank > 0 AND last_repayment_date > end_of_period
        )
    )
    WHERE step = 0 OR due_on > end_of_period AND coalesce(due_on >= first_repayment_date, true)
)
SELECT country_code, CAST(year(due_on) AS INTEGER) AS due_year, count(DISTINCT loan_number) AS n_loans,
    count(*) AS n_instalments,
    CAST(sum(cents // n + if(step = 0, cents % n, 0)) AS DECIMAL(22, 0)) * 0.01 AS amount
FROM instalments GROUP BY ALL
