WITH cells AS (
    FROM (SELECT * EXCLUDE (row_id, fetched_at, page_no) FROM api_rows)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (fetch_id))))
),
counted AS (
    SELECT *, if(raw IN {{missing_words}}, NULL, raw) AS value,
        count(*) OVER (PARTITION BY fetch_id, column_name, raw) AS frequency
    FROM cells
)
SELECT fetch_id, column_name, count(*) AS n_rows, count(*) - count(raw) AS n_null,
    count(raw) - count(value) AS n_missing_words, count(DISTINCT value) AS n_distinct,
    CAST(max(length(value)) AS INTEGER) AS max_length,
    first(value ORDER BY frequency DESC, value) FILTER (value IS NOT NULL) AS top_value
FROM counted GROUP BY fetch_id, column_name
