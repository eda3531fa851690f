-- One row per field of every CSV record, unquoted.
SELECT file_id, record_no, CAST(position AS INTEGER) AS position,
    if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS field
FROM (
    SELECT file_id, record_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
    FROM (
        SELECT *, regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
        FROM csv_records
    )
)
