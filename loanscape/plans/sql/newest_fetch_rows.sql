SELECT * EXCLUDE (row_id) FROM {{cleaned_api_rows}}
WHERE row_id IN (SELECT row_id FROM api_rows QUALIFY fetch_id = max(fetch_id) OVER ())
