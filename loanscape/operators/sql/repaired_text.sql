-- The text rows of $1 with missing-value words as nulls and Namibia's code restored.
SELECT * REPLACE (
    if(country = 'Namibia', 'NA', country_code) AS country_code,
    if(guarantor = 'Namibia', 'NA', guarantor_country_code) AS guarantor_country_code
)
FROM (
    SELECT row_id, if(
        list_contains(words, COLUMNS(* EXCLUDE (row_id, words))), NULL, COLUMNS(* EXCLUDE (row_id, words))
    )
    FROM (SELECT *, ARRAY {{missing_words}} AS words FROM $1)
)
