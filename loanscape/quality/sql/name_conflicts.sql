WITH offers (dimension, key_value, name) AS (
    SELECT 'project', project_id, project_name FROM import_data
    UNION SELECT 'country', country_code, country FROM import_data
    UNION SELECT 'country', guarantor_country_code, guarantor FROM import_data
),
stored (dimension, key_value, stored_name) AS (
    SELECT 'project', project_id, project_name FROM projects
    UNION ALL SELECT 'country', country_code, country FROM countries
)
SELECT dimension, key_value, stored.key_value IS NOT NULL AS is_stored, stored_name,
    list(name ORDER BY name) AS batch_names
FROM offers LEFT JOIN stored USING (dimension, key_value)
WHERE key_value IS NOT NULL AND name IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1 OR bool_or(stored.key_value IS NOT NULL AND name IS DISTINCT FROM stored_name)
