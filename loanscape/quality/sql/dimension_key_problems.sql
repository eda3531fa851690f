SELECT end_of_period, loan_number, column_name, missing_value
FROM (UNPIVOT loans ON project_id, country_code, guarantor_country_code INTO NAME column_name VALUE missing_value)
WHERE if(column_name = 'project_id',
    missing_value NOT IN (SELECT project_id FROM projects),
    missing_value NOT IN (SELECT country_code FROM countries))
