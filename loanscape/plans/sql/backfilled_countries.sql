WITH kept AS (
    SELECT * FROM {{usable_api_rows}}
    QUALIFY row_id = min(row_id) OVER (PARTITION BY end_of_period, loan_number)
),
roles AS (
    SELECT country_code, country, region, end_of_period, 1 AS role, loan_number FROM kept
    UNION ALL
    SELECT guarantor_country_code, guarantor, NULL, end_of_period, 2, loan_number FROM kept
    WHERE guarantor_country_code IS NOT NULL
),
described AS (
    SELECT * FROM roles
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY end_of_period, role, loan_number) = 1
)
SELECT country_code, country, region,
    EXISTS (FROM kept WHERE kept.guarantor_country_code = c.country_code) AS is_guarantor,
    (SELECT count(*) FROM kept WHERE kept.country_code = c.country_code) AS n_loan_rows,
    (SELECT count(DISTINCT project_id) FROM kept WHERE kept.country_code = c.country_code) AS n_projects
FROM described c
