-- The project table once the rows $1 are merged into it.
SELECT project_id, project_name, false AS is_new FROM projects
UNION ALL
SELECT project_id, project_name, true FROM $1 ANTI JOIN projects USING (project_id)
WHERE project_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY end_of_period, loan_number, project_name) = 1
