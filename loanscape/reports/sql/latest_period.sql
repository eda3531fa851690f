SELECT (SELECT max(end_of_period) FROM loans) AS latest_eop, count(*) AS n_years
FROM {{loans_per_year}}
