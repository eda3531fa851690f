WITH records AS (
    SELECT dense_rank() OVER (ORDER BY end_of_period DESC) AS age, loan_number,
        CAST(COLUMNS(* EXCLUDE (end_of_period, loan_number)) AS VARCHAR)
    FROM (FROM loans LEFT JOIN loan_money USING (end_of_period, loan_number))
    QUALIFY age <= 2
),
cells AS (
    SELECT loan_number, name, min(age) AS newest, max(age) AS oldest,
        max(value) FILTER (age = 2) AS old_value, max(value) FILTER (age = 1) AS new_value
    FROM records UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (age, loan_number))))
    GROUP BY ALL
)
SELECT loan_number,
    CASE WHEN oldest = 1 THEN 'added' WHEN newest = 2 THEN 'removed' ELSE 'changed' END AS change_kind,
    coalesce(list(name ORDER BY name) FILTER (newest < oldest AND old_value IS DISTINCT FROM new_value), [])
        AS changed_columns,
    CAST(max(old_value) FILTER (name = 'borrowers_obligation') AS DECIMAL(12, 2)) AS old_obligation,
    CAST(max(new_value) FILTER (name = 'borrowers_obligation') AS DECIMAL(12, 2)) AS new_obligation
FROM cells
GROUP BY loan_number, newest, oldest
HAVING newest = oldest OR bool_or(old_value IS DISTINCT FROM new_value)
