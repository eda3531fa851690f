-- Each language's 2,000 most cohesive phrases of two or three words, from plain count tables.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
places AS (
    SELECT lang, unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
),
counts AS (
    SELECT lang, [one] AS words, count(*) AS f FROM places GROUP BY lang, one
    UNION ALL
    SELECT lang, [one, two], count(two) FROM places GROUP BY lang, one, two
    UNION ALL
    SELECT lang, [one, two, three], count(three) FROM places GROUP BY lang, one, two, three
),
cuts AS (
    SELECT lang, words, f AS a, k, words[1:k] AS first_part, words[k + 1:] AS rest
    FROM counts JOIN range(1, 3) AS gaps(k) ON k < len(words)
    WHERE f >= 10
),
nested AS (
    SELECT lang, if(k = 2, first_part, rest) AS words, max(a) AS longer
    FROM cuts WHERE len(cuts.words) = 3
    GROUP BY ALL
),
weakest AS (
    SELECT cuts.lang, cuts.words, a, lefts.f AS l, rights.f AS r,
        (1000000 * a::HUGEINT * a // (lefts.f::HUGEINT * rights.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS lefts ON lefts.lang = cuts.lang AND lefts.words = first_part
    JOIN counts AS rights ON rights.lang = cuts.lang AND rights.words = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
),
standing AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, score
    FROM weakest LEFT JOIN nested USING (lang, words)
    WHERE longer IS NULL OR 100 * longer < 50 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM standing JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
