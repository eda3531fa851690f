WITH exported AS (SELECT CAST(COLUMNS(* EXCLUDE (file_id)) AS VARCHAR) FROM {{cleaned_csv_rows}}),
filled AS (UNPIVOT exported ON COLUMNS(*) INTO NAME column_name VALUE field)
SELECT column_name, position,
    (SELECT count(*) FROM exported) - count(field) AS n_null_words,
    CAST(0 AS BIGINT) AS n_empty,
    count(field) AS n_values
FROM {{staging_columns}} LEFT JOIN filled USING (column_name)
GROUP BY column_name, position
