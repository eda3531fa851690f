SELECT guarantor_country_code, country AS guarantor, count(*) AS n_loans,
    coalesce(sum(borrowers_obligation) FILTER (l.country_code = guarantor_country_code), 0) AS own_due,
    coalesce(sum(borrowers_obligation) FILTER (l.country_code <> guarantor_country_code), 0) AS foreign_due,
    count(DISTINCT nullif(l.country_code, guarantor_country_code)) AS n_foreign_countries
FROM {{latest loans}} l NATURAL JOIN loan_money
LEFT JOIN countries ON countries.country_code = guarantor_country_code
WHERE guarantor_country_code IS NOT NULL
GROUP BY guarantor_country_code, country
