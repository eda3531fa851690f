SELECT * EXCLUDE (row_id) FROM {{cleaned_api_rows}}
