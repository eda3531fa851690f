WITH respelled AS (
    SELECT file_id, position, field AS raw_name,
        replace(regexp_replace(replace(lower(field), ' ', '_'), '[()'']', '', 'g'), '3', 'thi') AS name
    FROM {{csv_fields}} WHERE record_no = 0
),
found AS (
    SELECT file_id, position, raw_name, CASE
        WHEN name = 'borrower_s_obligation' THEN 'borrowers_obligation'
        WHEN name IN ('effective_date_most_recent_', 'closed_date_most_recent_') THEN rtrim(name, '_')
        ELSE name
    END AS clean_name
    FROM respelled
),
expected AS (SELECT column_name AS clean_name FROM {{staging_columns}})
SELECT *, CASE
    WHEN clean_name NOT IN (FROM expected) THEN 'unknown'
    WHEN count(*) OVER (PARTITION BY file_id, clean_name) > 1 THEN 'repeated'
    ELSE 'ok'
END AS status
FROM found
UNION ALL
SELECT file_id, NULL, NULL, clean_name, 'missing'
FROM (SELECT file_id, unnest(ARRAY (FROM expected)) AS clean_name FROM (SELECT DISTINCT file_id FROM csv_records))
ANTI JOIN found USING (file_id, clean_name)
