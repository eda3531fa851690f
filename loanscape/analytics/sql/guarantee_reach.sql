WITH RECURSIVE links AS (
    SELECT DISTINCT country_code AS borrowing, guarantor_country_code AS guaranteeing
    FROM {{latest loans}} WHERE guarantor_country_code <> country_code
),
walks (country_code, reached_code, n_hops) AS (
    SELECT borrowing, guaranteeing, 1 FROM links
    UNION
    SELECT country_code, guaranteeing, n_hops + 1 FROM walks JOIN links ON borrowing = reached_code
    WHERE n_hops < (SELECT count(DISTINCT borrowing) FROM links)
)
SELECT country_code, reached_code, min(n_hops) AS n_hops
FROM walks WHERE country_code <> reached_code GROUP BY ALL
