WITH drift AS {{header_drift}}, from_files AS {{cleaned_csv_rows}}, from_api AS {{cleaned_api_rows}}
SELECT 'csv' AS source, file_id AS delivery_id, count(*) FILTER (record_no <> 0) AS rows_in,
    (SELECT CAST(count(position) AS INTEGER) FROM drift WHERE drift.file_id = r.file_id) AS columns_in,
    (SELECT count(*) FROM from_files WHERE from_files.file_id = r.file_id) AS rows_out,
    if(file_id IN (SELECT file_id FROM drift WHERE status IN ('missing', 'repeated')), 0, 33) AS columns_out
FROM csv_records r GROUP BY file_id
UNION ALL
SELECT 'api', fetch_id, count(*), 33, count(from_api.row_id), 33
FROM api_rows LEFT JOIN from_api USING (row_id) GROUP BY fetch_id
