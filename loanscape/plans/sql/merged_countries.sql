SELECT * FROM {{countries_after import_data}}
