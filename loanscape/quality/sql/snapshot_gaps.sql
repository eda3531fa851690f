WITH grid AS (
    SELECT loan_number, end_of_period, loans.project_id IS NOT NULL AS present,
        count(loans.project_id) OVER (PARTITION BY loan_number ORDER BY end_of_period) AS seen_so_far,
        count(loans.project_id) OVER (PARTITION BY loan_number) AS seen_in_all
    FROM (
        SELECT loan_number, unnest(ARRAY (SELECT DISTINCT end_of_period FROM loans)) AS end_of_period
        FROM (SELECT DISTINCT loan_number FROM loans)
    ) LEFT JOIN loans USING (loan_number, end_of_period)
)
SELECT loan_number, min(end_of_period) AS gap_from, max(end_of_period) AS gap_to, count(*) AS n_periods,
    seen_so_far < seen_in_all AS came_back
FROM grid WHERE NOT present AND seen_so_far > 0
GROUP BY loan_number, seen_so_far, seen_in_all
