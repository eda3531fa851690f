SELECT country, country_code, count(*) AS total_loans
FROM {{latest loans}} JOIN countries USING (country_code)
GROUP BY ALL
ORDER BY total_loans DESC, country NULLS FIRST, country_code
