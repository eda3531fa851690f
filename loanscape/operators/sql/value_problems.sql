-- The values of the text rows $1 that do not fit their staging type.
WITH cells AS (
    UNPIVOT {{repaired_text $1}} ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE raw_value
),
limited AS (
    SELECT *, CASE
        WHEN column_name IN ('country_code', 'guarantor_country_code') THEN 2
        WHEN column_name = 'loan_type' THEN 5
        WHEN column_name IN ('loan_number', 'project_id') THEN 10
        WHEN column_name IN ('region', 'country', 'guarantor', 'loan_status', 'currency_of_commitment') THEN 50
        WHEN column_name IN ('borrower', 'project_name') THEN 100
    END AS text_limit
    FROM cells
)
SELECT row_id, column_name, CASE
    WHEN text_limit IS NOT NULL THEN if(length(raw_value) > text_limit, 'too_long', NULL)
    WHEN column_name = 'end_of_period' OR column_name LIKE '%date%' THEN if(
        raw_value NOT LIKE '0000%'
        AND regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00\.000')
        AND try_cast(left(raw_value, 10) AS DATE) IS NOT NULL, NULL, 'bad_date')
    WHEN NOT regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
    WHEN column_name = 'interest_rate'
        THEN if(abs(try_cast(raw_value AS DECIMAL(38, 4))) < 1000, NULL, 'out_of_range')
    ELSE if(abs(try_cast(raw_value AS DECIMAL(38, 2))) < 10000000000, NULL, 'out_of_range')
END AS problem, raw_value
FROM limited
WHERE problem IS NOT NULL
