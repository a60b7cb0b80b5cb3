-- The cleaned names of both editions of the gazetteer.
WITH names AS (
    SELECT edition, trim(regexp_replace(lower(locations), '[\pZ\t-\r\x85]+', ' ', 'g')) AS name,
           count(*) AS source_rows, min([province, district]) AS region
    FROM (SELECT 'current' AS edition, * FROM gazetteer UNION ALL SELECT 'next', * FROM gazetteer_next)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT edition, name, source_rows, region[1] AS province, region[2] AS district,
       list(coalesce(lemma, spelling) ORDER BY n) AS words,
       string_agg(coalesce(lemma, spelling), ' ' ORDER BY n) AS label
FROM names, unnest(regexp_extract_all(replace(name, chr(173), ''), '[\pL\pN_]+')) WITH ORDINALITY AS split(spelling, n)
     LEFT JOIN best_lemmas ON form = spelling
WHERE spelling NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
