SELECT *, CASE
    WHEN borrowers_obligation >= 5 * previous_obligation AND borrowers_obligation >= 5 * next_obligation THEN 'up'
    WHEN 5 * borrowers_obligation <= previous_obligation AND 5 * borrowers_obligation <= next_obligation THEN 'down'
END AS direction
FROM (
    SELECT end_of_period, loan_number, lag(borrowers_obligation) OVER in_time AS previous_obligation,
        borrowers_obligation, lead(borrowers_obligation) OVER in_time AS next_obligation
    FROM loan_money WHERE borrowers_obligation IS NOT NULL
    WINDOW in_time AS (PARTITION BY loan_number ORDER BY end_of_period)
)
WHERE previous_obligation > 0 AND next_obligation > 0 AND direction IS NOT NULL
