WITH applied AS (
    SELECT * FROM (VALUES ('EC', 'XE'), ('NA', 'XN')) pairs (old_code, new_code)
    WHERE old_code IN (SELECT country_code FROM countries)
        AND new_code NOT IN (SELECT country_code FROM countries)
)
SELECT end_of_period, loan_number,
    loans.country_code AS old_country_code,
    coalesce(b.new_code, loans.country_code) AS country_code,
    loans.guarantor_country_code AS old_guarantor_code,
    coalesce(g.new_code, loans.guarantor_country_code) AS guarantor_country_code
FROM loans
LEFT JOIN applied b ON b.old_code = loans.country_code
LEFT JOIN applied g ON g.old_code = loans.guarantor_country_code
WHERE b.new_code IS NOT NULL OR g.new_code IS NOT NULL
