-- The names of the staging columns with their positions.
SELECT column_name, CAST(row_number() OVER () AS INTEGER) AS position FROM (DESCRIBE import_data)
