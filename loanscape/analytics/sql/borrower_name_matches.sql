WITH names AS (
    SELECT DISTINCT country_code, trim(regexp_replace(lower(borrower), ' +', ' ', 'g'), ' ') AS name FROM loans
),
-- DuckDB's edit distance counts bytes, so each pair's characters are first mapped to single bytes.
pairs AS (
    SELECT country_code, a.name AS name_a, b.name AS name_b,
        list_distinct(string_split(a.name || b.name, '')) AS letters
    FROM names a JOIN names b USING (country_code)
    WHERE a.name <> '' AND a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT country_code, name_a, name_b, CAST(levenshtein(
    array_to_string([chr(list_position(letters, c)) FOR c IN string_split(name_a, '')], ''),
    array_to_string([chr(list_position(letters, c)) FOR c IN string_split(name_b, '')], '')
) AS INTEGER) AS distance
FROM pairs
WHERE distance <= 2
