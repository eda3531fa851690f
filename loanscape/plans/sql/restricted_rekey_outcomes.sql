WITH tested AS (
    SELECT change_id, old_project_id, new_project_id,
        (SELECT count(*) FROM loans WHERE project_id = old_project_id) AS n_references,
        old_project_id IN (SELECT project_id FROM projects) AS known,
        new_project_id IN (SELECT project_id FROM projects) AS taken
    FROM project_changes WHERE change_type = 'rekey'
),
decided AS (
    SELECT *, CASE
        WHEN old_project_id IS NULL OR new_project_id IS NULL OR length(new_project_id) > 10 THEN 'invalid'
        WHEN NOT known THEN 'unknown'
        WHEN n_references > 0 THEN 'referenced'
        WHEN taken THEN 'taken'
    END AS refusal
    FROM tested
)
SELECT change_id, old_project_id, new_project_id, n_references, coalesce(refusal, if(
    EXISTS (
        FROM decided b
        WHERE b.refusal IS NULL AND b.change_id < a.change_id
            AND (b.old_project_id = a.old_project_id OR b.new_project_id = a.new_project_id)),
    'superseded', 'applied')) AS outcome
FROM decided a
