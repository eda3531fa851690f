WITH api_text AS {{api_text}}
SELECT * FROM {{typed_rows api_text}}
