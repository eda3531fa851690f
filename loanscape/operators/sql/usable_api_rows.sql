-- The clean and complete API rows, with their fetch.
WITH cleaned AS {{cleaned_api_rows}}
SELECT * FROM {{complete_rows cleaned}} JOIN (SELECT row_id, fetch_id FROM api_rows) USING (row_id)
