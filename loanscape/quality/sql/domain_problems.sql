WITH api_text AS {{api_text}}
SELECT * FROM {{value_problems api_text}}
