WITH from_files AS (
    SELECT DISTINCT * EXCLUDE (file_id) FROM {{cleaned_csv_rows}} WHERE loan_number IS NOT NULL
),
from_api AS (
    SELECT DISTINCT * EXCLUDE (row_id) FROM {{cleaned_api_rows}} WHERE loan_number IS NOT NULL
),
unshared AS ((FROM from_files EXCEPT FROM from_api) UNION ALL (FROM from_api EXCEPT FROM from_files)),
compared AS (
    SELECT *, {{holds_key from_files}} AS in_csv, {{holds_key from_api}} AS in_api,
        {{holds_key unshared}} AS differs
    FROM (
        SELECT end_of_period, loan_number FROM from_files
        UNION SELECT end_of_period, loan_number FROM from_api
    ) staged
    WHERE end_of_period IN (SELECT end_of_period FROM from_files INTERSECT SELECT end_of_period FROM from_api)
)
SELECT end_of_period, count(*) FILTER (NOT differs) AS n_equal,
    count(*) FILTER (in_csv AND in_api AND differs) AS n_different,
    count(*) FILTER (NOT in_api) AS n_csv_only, count(*) FILTER (NOT in_csv) AS n_api_only
FROM compared GROUP BY end_of_period
