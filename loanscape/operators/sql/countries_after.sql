-- The country table once the rows $1 are merged into it.
WITH with_borrowers AS (
    SELECT *, 'stored' AS origin FROM countries
    UNION ALL
    SELECT country_code, country, region, false, 'borrower'
    FROM $1 ANTI JOIN countries USING (country_code)
    WHERE country_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY end_of_period, loan_number, country, region) = 1
),
guarantors AS (
    SELECT guarantor_country_code AS country_code, guarantor FROM $1
    WHERE guarantor_country_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY guarantor_country_code ORDER BY end_of_period, loan_number, guarantor) = 1
)
SELECT * REPLACE (if(country_code IN (SELECT country_code FROM guarantors), true, is_guarantor) AS is_guarantor)
FROM with_borrowers
UNION ALL
SELECT country_code, guarantor, NULL, true, 'guarantor'
FROM guarantors ANTI JOIN with_borrowers USING (country_code)
