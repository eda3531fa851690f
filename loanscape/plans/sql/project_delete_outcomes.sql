SELECT *, CASE
    WHEN project_id NOT IN (SELECT project_id FROM projects) THEN 'unknown'
    WHEN n_references > 0 THEN 'blocked'
    ELSE 'deleted'
END AS outcome
FROM (
    SELECT project_id, n_requests, count(loan_number) AS n_references, max(end_of_period) AS last_referenced
    FROM (
        SELECT old_project_id AS project_id, count(*) AS n_requests FROM project_changes
        WHERE change_type = 'delete' AND old_project_id IS NOT NULL GROUP BY ALL
    ) LEFT JOIN loans USING (project_id)
    GROUP BY ALL
)
