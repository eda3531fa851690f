SELECT country_code, place, loan_number, project_name, borrowers_obligation,
    {{fraction borrowers_obligation country_due}} AS share
FROM (
    SELECT *, sum(borrowers_obligation) OVER (PARTITION BY country_code) AS country_due,
        CAST(row_number() OVER (PARTITION BY country_code ORDER BY borrowers_obligation DESC, loan_number) AS INTEGER)
            AS place
    FROM {{latest loans}} NATURAL JOIN loan_money
    WHERE borrowers_obligation > 0
) LEFT JOIN projects USING (project_id)
WHERE place <= 5
