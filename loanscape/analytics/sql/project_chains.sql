WITH RECURSIVE links AS (
    SELECT old_project_id AS project_id, arg_min(new_project_id, change_id) AS next_id
    FROM project_changes
    WHERE change_type = 'rekey' AND old_project_id IS NOT NULL AND new_project_id IS NOT NULL
    GROUP BY ALL
),
resolved AS (
    SELECT project_id, next_id AS final_project_id, 1 AS n_hops FROM links
    WHERE next_id NOT IN (SELECT project_id FROM links)
    UNION ALL
    SELECT links.project_id, final_project_id, n_hops + 1 FROM links JOIN resolved ON resolved.project_id = next_id
)
SELECT project_id, final_project_id, n_hops, n_hops IS NULL AS is_cyclic,
    (SELECT count(DISTINCT loan_number) FROM loans WHERE loans.project_id = links.project_id) AS n_loans
FROM links LEFT JOIN resolved USING (project_id)
