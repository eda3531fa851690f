WITH counts AS (
    SELECT 'missing_required' AS rule,
        count(*) - (SELECT count(*) FROM {{complete_rows import_data}}) AS n_rows
    FROM import_data
    UNION ALL
    SELECT 'repeated_key', coalesce(sum(n_rows), 0) FROM {{key_clashes}} WHERE n_rows > 1
    UNION ALL
    SELECT 'stored_key', coalesce(sum(n_rows), 0) FROM {{key_clashes}}
    WHERE in_loans OR in_money OR in_dates OR in_thirdparty
    UNION ALL
    SELECT 'project_conflict', count(*) FROM import_data a ANTI JOIN projects USING (project_id)
    WHERE EXISTS (
        FROM import_data b
        WHERE b.project_id = a.project_id AND b.project_name IS DISTINCT FROM a.project_name)
    UNION ALL
    SELECT 'country_conflict', count(*) FROM import_data a ANTI JOIN countries USING (country_code)
    WHERE EXISTS (
        FROM import_data b
        WHERE b.country_code = a.country_code
            AND (b.country IS DISTINCT FROM a.country OR b.region IS DISTINCT FROM a.region))
)
SELECT rule, CAST(n_rows AS BIGINT) AS n_rows, max(n_rows) OVER () = 0 AS loaded FROM counts
