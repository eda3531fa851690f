WITH RECURSIVE uses AS (
    SELECT DISTINCT project_id, country_code, nullif(trim(lower(borrower), ' '), '') AS name FROM loans
),
ties AS (
    SELECT DISTINCT a.project_id, b.project_id AS other FROM uses a JOIN uses b USING (country_code, name)
),
labels (project_id, group_id) USING KEY (project_id) AS (
    SELECT DISTINCT project_id, project_id FROM loans
    UNION ALL
    SELECT other, min(changed.group_id)
    FROM labels changed JOIN ties USING (project_id) JOIN recurring.labels known ON known.project_id = other
    WHERE changed.group_id < known.group_id
    GROUP BY other
)
SELECT project_id, group_id, count(*) OVER same_group AS group_projects,
    coalesce(sum(due) OVER same_group, 0) AS group_due
FROM labels LEFT JOIN (
    SELECT project_id, sum(borrowers_obligation) AS due FROM {{latest loans}} NATURAL JOIN loan_money GROUP BY ALL
) USING (project_id)
WINDOW same_group AS (PARTITION BY group_id)
