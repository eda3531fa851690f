SELECT * FROM {{projects_after import_data}}
