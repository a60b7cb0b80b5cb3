-- The cleaned tokens of all articles. The header counts as segment -1.
WITH segments AS (
    SELECT doc, unnest(texts) AS segment, generate_subscripts(texts, 1)::INT - 2 AS seg
    FROM (SELECT doc, list_prepend(header, string_split(replace(detail, '?', '.'), '.')) AS texts FROM news)
), spellings AS (
    SELECT doc, seg, unnest(words) AS spelling, generate_subscripts(words, 1) AS n
    FROM (SELECT *, regexp_extract_all(replace(segment, chr(173), ''), '[\pL\pN_]+') AS words FROM segments)
)
SELECT doc, seg, row_number() OVER (PARTITION BY doc, seg ORDER BY n)::INT - 1 AS pos,
       coalesce(lemma, lower(spelling)) AS token, regexp_matches(spelling, '^\p{Lu}') AS is_candidate, spelling
FROM spellings LEFT JOIN best_lemmas ON form = lower(spelling)
WHERE lower(spelling) NOT IN (SELECT word FROM stop_words)
