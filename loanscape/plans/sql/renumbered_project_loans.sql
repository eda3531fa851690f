WITH first_per_old AS (
    SELECT * FROM project_changes
    WHERE change_type = 'rekey' AND length(new_project_id) <= 10
        AND old_project_id IN (SELECT project_id FROM projects)
        AND new_project_id NOT IN (SELECT project_id FROM projects)
    QUALIFY change_id = min(change_id) OVER (PARTITION BY old_project_id)
),
applied AS (FROM first_per_old QUALIFY change_id = min(change_id) OVER (PARTITION BY new_project_id))
SELECT end_of_period, loan_number, change_id, old_project_id, new_project_id AS project_id, project_name
FROM loans JOIN projects USING (project_id) JOIN applied ON old_project_id = loans.project_id
